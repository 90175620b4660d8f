"""Two-stage shuffle that routes `shared_passages` requests to their slots, for corpora with very many slots.

If each of n bundles sent a row to each of n slots, the row count would grow as n * n, with eventually one record per
row. Instead, adjacent slots are range-partitioned by `district` and bundles are hash-partitioned by `band`, with about
sqrt(n) of each. A bundle sends one packet to each district. The relay for each (band, district) merges its packets,
sends the slots one deduplicated request per minimizer, and then routes the responses back to the original packets.

A relay holds about as many records as one bundle, and a minimizer that occurs in every bundle reaches its slot
once per band. The responses are identical to those of the single-stage shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from casewatch.llm import shared_passages
from casewatch.llm.shared_passages import MINIMIZER_REQUEST_SCHEMA
from casewatch.llm.texts import flatten, run_starts, to_binary_array

# `slots` is parallel to `records` and stores each record's slot as a 32-bit integer.
PACKET_SCHEMA = "bundle long, district long, slots binary, records binary"


def slots_per_partition(n_slots: int) -> int:
    """Return the number of slots per district, which is also the number of bands."""
    return math.isqrt(n_slots - 1) + 1


def build_request_packets(bundles: GroupedData, window: int, n_slots: int) -> DataFrame:
    """Return each bundle's requests as `PACKET_SCHEMA` rows, with the bundle's `band`."""
    partition_size = slots_per_partition(n_slots)

    def build_packets(bundle: pa.Table) -> pa.Table:
        return _pack_requests(
            shared_passages.build_minimizer_requests(bundle, window, n_slots),
            partition_size,
        )

    return bundles.applyInArrow(build_packets, PACKET_SCHEMA).withColumn(
        "band", pmod(xxhash64("bundle"), lit(partition_size))
    )


def merge_requests(parcels: DataFrame) -> DataFrame:
    """Merge each relay's packets into `MINIMIZER_REQUEST_SCHEMA` rows, storing the band in the `bundle` column."""
    return parcels.groupBy("band", "district").applyInArrow(
        _merge_packets, MINIMIZER_REQUEST_SCHEMA
    )


def build_response_packets(parcels: DataFrame, n_slots: int) -> DataFrame:
    """Return each packet's records whose minimizer occurs in multiple documents, with the winning label."""
    responses_df = (
        merge_requests(parcels)
        .groupBy("slot")
        .applyInArrow(shared_passages.answer, MINIMIZER_REQUEST_SCHEMA)
    )
    keyed_responses_df = responses_df.selectExpr(
        "bundle AS band",
        f"slot div {slots_per_partition(n_slots)} AS district",
        "slot",
        "records",
    )
    cogrouped = parcels.groupBy("band", "district").cogroup(
        keyed_responses_df.groupBy("band", "district")
    )
    return cogrouped.applyInArrow(_route_responses, PACKET_SCHEMA)


def unpack_packets(parcels: pa.Table) -> pa.Table:
    """Unpack one bundle's packets into (slot, records) rows."""
    (records, _), slots = flatten(parcels["records"], np.int64), _slots(parcels)
    return pa.table(_group_by_slot(slots, records))


def _pack_requests(requests: pa.Table, partition_size: int) -> pa.Table:
    records, offsets = flatten(requests["records"], np.int64)
    slots = requests["slot"].to_numpy()
    group_starts = run_starts(slots // partition_size)
    packet_offsets = np.append(offsets[group_starts], len(records))
    return pa.table(
        {
            "bundle": requests["bundle"].take(group_starts),
            "district": slots[group_starts] // partition_size,
            "slots": to_binary_array(
                np.repeat(slots.astype(np.int32), np.diff(offsets)), packet_offsets
            ),
            "records": to_binary_array(records, packet_offsets),
        }
    )


def _merge_packets(parcels: pa.Table) -> pa.Table:
    (records, _), slots = flatten(parcels["records"], np.int64), _slots(parcels)
    order = np.lexsort((records, slots))
    records, slots = records[order], slots[order]
    group_starts = run_starts(slots, records >> 32)
    deduped_records = records[group_starts] | shared_passages.MULTI_DOCUMENT_FLAG * (
        np.diff(group_starts, append=len(records)) > 1
    )
    requests = _group_by_slot(slots[group_starts], deduped_records)
    return pa.table(
        {"bundle": pa.repeat(parcels["band"][0], len(requests["slot"]))} | requests
    )


def _route_responses(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    (records, offsets), slots = flatten(parcels["records"], np.int64), _slots(parcels)
    matched_indices, winning_records = shared_passages.lookup_winning_records(
        shared_passages.decode_minimizers(slots, records), answers
    )
    packet_offsets = np.searchsorted(matched_indices, offsets)
    payload = {
        "slots": to_binary_array(
            slots[matched_indices].astype(np.int32), packet_offsets
        ),
        "records": to_binary_array(winning_records, packet_offsets),
    }
    return pa.table(
        {name: parcels[name] for name in ("bundle", "district")} | payload
    ).filter(np.diff(packet_offsets) > 0)


def _slots(parcels: pa.Table) -> np.ndarray:
    return flatten(parcels["slots"], np.int32)[0].astype(np.int64)


def _group_by_slot(slots: np.ndarray, records: np.ndarray) -> dict:
    group_starts = run_starts(slots)
    return {
        "slot": slots[group_starts],
        "records": to_binary_array(records, np.append(group_starts, len(records))),
    }
