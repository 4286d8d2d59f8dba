-- uses: distinct_dates
SELECT strftime("Date", '%Y%m%d')::INT AS DateKey, "Date", year("Date")::INT AS "Year",
       quarter("Date")::INT AS "Quarter", month("Date")::INT AS "Month", day("Date")::INT AS "Day",
       dayname("Date") AS DayName, monthname("Date") AS MonthName
FROM distinct_dates
