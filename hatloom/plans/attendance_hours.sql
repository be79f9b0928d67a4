-- Worked hours per employee and day from the daily check-ins.
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM punch_pages ORDER BY page_id),
el AS (SELECT page_id, device_sn, unnest(data) AS p FROM pages),
x AS (
  SELECT page_id, device_sn, regexp_replace(p.emp_code, '^\s+|\s+$', '', 'g') AS emp_code, p.punch_time AS pt FROM el
),
codes AS (
  SELECT attendance_device_id AS emp_code, min(name) AS employee FROM employees
  WHERE status = 'Active' AND attendance_device_id IS NOT NULL GROUP BY attendance_device_id
),
ingest AS (
  SELECT c.employee, x.emp_code, CAST(try_strptime(x.pt, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS punch_time, x.page_id, x.device_sn
  FROM x JOIN codes c ON c.emp_code = x.emp_code
  WHERE x.emp_code <> '' AND regexp_full_match(x.pt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(x.pt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
punches AS (SELECT employee, punch_time AS time, min(device_sn) AS device_id FROM ingest GROUP BY employee, punch_time),
daily AS (
  SELECT employee, CAST(time AS DATE) AS day, min(time) AS t1, max(time) AS tn, count(*) AS n FROM punches
  WHERE strftime(time, '%H:%M:%S') BETWEEN '05:30:00' AND '21:00:00' GROUP BY employee, CAST(time AS DATE)
), daily_rows AS (
  SELECT employee, day, 'IN' AS log_type, t1 AS time FROM daily
  UNION ALL SELECT employee, day, 'OUT', tn FROM daily WHERE n > 1
)
SELECT employee, day, CASE WHEN n > 1 THEN CAST(CAST((date_diff('second', t1, tn) * 100 + 1800) // 3600 AS DECIMAL(12,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) END AS hours FROM daily
