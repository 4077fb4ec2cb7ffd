-- Twenty-bin histograms of both scores, worked out in whole tenths.
-- uses: patient_table
WITH scores AS (
    SELECT 'charlson_score' AS score, charlson_score * 10 AS tenths FROM patient_table
    UNION ALL SELECT 'hfrs_score', round(hfrs_score * 10)::BIGINT FROM patient_table
),
bins AS (
    SELECT score, if(min(tenths) = max(tenths), 5, 0) AS margin, min(tenths) - margin AS low,
        max(tenths) + margin - low AS width, unnest(range(1, 21))::INT AS bin_no
    FROM scores
    GROUP BY score
)
SELECT score, bin_no, (20 * low + width * (bin_no - 1)) / 200 AS lower_edge,
    (20 * low + width * bin_no) / 200 AS upper_edge,
    count(*) FILTER (
        20 * (tenths - low) >= width * (bin_no - 1) AND (20 * (tenths - low) < width * bin_no OR bin_no = 20)
    ) AS patients
FROM bins JOIN scores USING (score)
GROUP BY ALL
