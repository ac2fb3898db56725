, per AS (SELECT account_id, count(*) AS n FROM coh_actions GROUP BY account_id),
st AS (SELECT min(n) AS lo, max(n) AS hi, median(n)::DOUBLE AS med FROM per),
binned AS (SELECT CASE WHEN st.hi = st.lo THEN 13 ELSE least(25, CAST(floor(25 * (per.n - st.lo) / (st.hi - st.lo)::DOUBLE) AS INTEGER) + 1) END AS bin
           FROM per, st)
SELECT g.bin,
       CASE WHEN st.hi = st.lo THEN st.lo - 0.5 + (g.bin - 1) * 0.04 ELSE st.lo + (g.bin - 1) * (st.hi - st.lo) / 25.0 END AS bin_start,
       CASE WHEN st.hi = st.lo THEN st.lo - 0.5 + g.bin * 0.04 ELSE st.lo + g.bin * (st.hi - st.lo) / 25.0 END AS bin_end,
       (SELECT count(*) FROM binned b WHERE b.bin = g.bin) AS account_count,
       st.med AS median_actions
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 26)) g, st
