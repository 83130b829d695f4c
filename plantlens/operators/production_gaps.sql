WITH shifts(i, name) AS (VALUES (0, 'Day'), (1, 'Evening'), (2, 'Night')),
filled AS (
    SELECT DISTINCT r.line_id, r.date, s.i FROM fact_production_run r
    JOIN shifts s ON lower(s.name) = lower(regexp_replace(r.shift, '^\s+|\s+$', '', 'g')) WHERE r.line_id IS NOT NULL
), first AS (
    SELECT line_id, min(date) AS d, arg_min(i, (date, i)) AS i FROM filled GROUP BY line_id
), expected AS (
    SELECT f.line_id, CAST(t.d AS DATE) AS date, s.i, s.name
    FROM first f, generate_series(DATE '2000-01-01', (SELECT max(date) FROM fact_production_run), INTERVAL 1 DAY) AS t(d), shifts s
    WHERE t.d > f.d OR (t.d = f.d AND s.i >= f.i)
), numbered AS (
    SELECT e.*, f.line_id IS NULL AS missing, row_number() OVER (PARTITION BY e.line_id ORDER BY e.date, e.i) AS n,
           max(e.date) OVER () AS last
    FROM expected e LEFT JOIN filled f USING (line_id, date, i)
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY line_id ORDER BY n) AS island FROM numbered WHERE missing
)
SELECT line_id, min(date) AS from_date, arg_min(name, n) AS from_shift, max(date) AS to_date, arg_max(name, n) AS to_shift,
       count(*) AS missing_shifts, bool_or(date = last AND i = 2) AS is_open
FROM islands GROUP BY line_id, island
