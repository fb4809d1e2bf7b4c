SELECT field_name, raw_value AS answer, CASE
    WHEN field_name IN ('self_cooking', 'late_delivery', 'poor_hygiene')
        AND lower(stripped) NOT IN ('yes', 'true', '1', 'no', 'false', '0')
        THEN 'false'
    WHEN regexp_matches(field_name, 'convenience|concern|experience|offers')
        AND raw_value NOT IN ('Strongly agree', 'Agree', 'Neutral', 'Disagree', 'Strongly disagree')
        THEN 'neutral'
END AS stored_as, count(*) AS records
FROM field_values
WHERE stored_as IS NOT NULL
GROUP BY ALL
