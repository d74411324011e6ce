-- landed files with their row counts
SELECT source_file, count(*) AS rows FROM totals_extract GROUP BY source_file
