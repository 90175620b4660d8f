SELECT dias, n_entered, n_base, (tenths + (2 * rest > n_base OR 2 * rest = n_base AND tenths % 2 = 1)::INT) / 10 AS pct
FROM (SELECT *, 1000 * n_entered // n_base AS tenths, 1000 * n_entered % n_base AS rest FROM curve)
WHERE dias IN (7, 14, 21, 28, 42)
