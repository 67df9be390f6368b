-- Values with |0.6745 (x - median) / MAD| > 3.5 per indicator of at least 10 values (DuckDB dialect).
WITH m AS (SELECT * FROM {{clean_measurements}} WHERE indicator_id IS NOT NULL AND actual_value IS NOT NULL),
med AS (SELECT indicator_id, median(actual_value) AS median FROM m GROUP BY indicator_id HAVING count(*) >= 10),
mad AS (SELECT m.indicator_id, median(abs(m.actual_value - med.median)) AS mad FROM m JOIN med USING (indicator_id) GROUP BY m.indicator_id)
SELECT m.measurement_id, m.indicator_id, m.entity_id, m.measurement_date, m.actual_value, med.median, mad.mad,
       0.6745 * (m.actual_value - med.median) / mad.mad AS robust_z
FROM m JOIN med USING (indicator_id) JOIN mad USING (indicator_id)
WHERE mad.mad <> 0 AND abs(0.6745 * (m.actual_value - med.median) / mad.mad) > 3.5
