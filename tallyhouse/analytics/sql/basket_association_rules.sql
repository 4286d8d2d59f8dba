-- uses: stacked_lines
WITH contents AS (
    SELECT DISTINCT orderid, productid FROM stacked_lines
    WHERE orderid IS NOT NULL AND productid IS NOT NULL AND quantity > 0),
item_sets AS (
    SELECT [productid] AS items, count(*) AS baskets FROM contents GROUP BY ALL
    UNION ALL
    SELECT [a.productid, b.productid], count(*)
    FROM contents a JOIN contents b ON b.orderid = a.orderid AND b.productid > a.productid
    GROUP BY a.productid, b.productid HAVING count(*) >= 10
    UNION ALL
    SELECT [a.productid, b.productid, c.productid], count(*)
    FROM contents a
    JOIN contents b ON b.orderid = a.orderid AND b.productid > a.productid
    JOIN contents c ON c.orderid = a.orderid AND c.productid > b.productid
    GROUP BY a.productid, b.productid, c.productid HAVING count(*) >= 10),
rules AS (
    SELECT *, list_filter(items, lambda item: item != consequent) AS antecedents
    FROM (SELECT *, unnest(items) AS consequent FROM item_sets WHERE len(items) > 1))
SELECT antecedents[1] AS antecedent_1, antecedents[2] AS antecedent_2, consequent, rules.baskets AS basket_count,
       rules.baskets / given.baskets AS confidence,
       confidence / (alone.baskets / (SELECT count(DISTINCT orderid) FROM contents)) AS lift
FROM rules JOIN item_sets given ON given.items = antecedents JOIN item_sets alone ON alone.items = [consequent]
