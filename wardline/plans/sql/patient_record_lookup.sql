-- One patient's coded facts in time order.
SELECT row_number() OVER (ORDER BY datetime NULLS FIRST, document_data_id) AS row_no, *
FROM document_data
WHERE patient_id = 'PT9E3779B97F'
