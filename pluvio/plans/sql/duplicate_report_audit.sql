WITH pr AS (SELECT gauge_id, year, month, revision, report_id, count(*) AS copies FROM monthly_reports GROUP BY ALL),
pp AS (SELECT gauge_id, year, month, sum(copies) AS rows, count(*) AS reports, count(*) FILTER (WHERE revision = mx) AS at_top FROM (SELECT *, max(revision) OVER (PARTITION BY gauge_id, year, month) AS mx FROM pr) GROUP BY ALL)
SELECT gauge_id, CAST(sum(rows) AS BIGINT) AS n_rows, CAST(sum(reports) AS BIGINT) AS n_reports,
  CAST(sum(rows) - sum(reports) AS BIGINT) AS redelivered, count(*) AS periods,
  CAST(sum(reports) - count(*) AS BIGINT) AS superseded, count(*) FILTER (WHERE at_top >= 2) AS same_revision_conflicts
FROM pp GROUP BY gauge_id
