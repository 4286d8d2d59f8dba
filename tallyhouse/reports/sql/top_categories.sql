-- uses: ranked_categories
SELECT * FROM ranked_categories WHERE "Rank" <= 3 ORDER BY "Rank"
