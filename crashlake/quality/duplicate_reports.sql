SELECT report_id, min(report_id) OVER copies AS kept_report_id, count(*) OVER copies AS n_copies
FROM crash_reports
WINDOW copies AS (PARTITION BY date, time, location, operator, flight_no, route, type, registration, serial_no,
                               aboard, fatalities, ground, summary)
QUALIFY report_id <> kept_report_id
