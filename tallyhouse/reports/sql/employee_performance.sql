-- uses: ranked_employees
SELECT * EXCLUDE ("Rank") FROM ranked_employees ORDER BY "Rank"
