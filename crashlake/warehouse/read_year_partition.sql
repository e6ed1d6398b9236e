-- uses: curate_reports
SELECT * FROM curate_reports WHERE year = 2009
