-- One row per user with the lowest-named employee's department details.
SELECT user_id, name AS employee, department, designation, parent_department, company FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY name) AS r FROM employees WHERE user_id IS NOT NULL
) WHERE r = 1
