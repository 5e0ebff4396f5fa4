-- Lab rows per lab name and unit, with result counts and extremes.
SELECT labname, labmeasurenamesystem AS unit, count(*) AS n_rows, count(labresult) AS n_results,
       min(labresult) AS min_result, max(labresult) AS max_result
FROM observations WHERE labname IS NOT NULL
GROUP BY labname, labmeasurenamesystem
