-- uses: ranked_employees
SELECT * FROM ranked_employees WHERE "Rank" <= 3 ORDER BY "Rank"
