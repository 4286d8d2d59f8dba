-- uses: ranked_categories
SELECT * EXCLUDE ("Rank") FROM ranked_categories ORDER BY "Rank"
