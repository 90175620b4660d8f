SELECT dias, f, n_base, snapshot::VARCHAR AS snapshot FROM curve, latest
