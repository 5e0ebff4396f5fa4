-- Observation rows without the medication sentinel chart value.
SELECT * FROM observations WHERE nursingchartvalue IS DISTINCT FROM 'Unable to score due to medication'
