-- uses: ranked_countries
SELECT * FROM ranked_countries WHERE "Rank" <= 10 ORDER BY "Rank"
