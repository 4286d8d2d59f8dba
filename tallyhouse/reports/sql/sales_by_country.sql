-- uses: ranked_countries
SELECT * EXCLUDE ("Rank") FROM ranked_countries ORDER BY "Rank"
