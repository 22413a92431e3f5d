-- The card ranges in report order. Null counts are looked up as 0.
SELECT *
FROM (
    VALUES ('1', 1, 1, 1), ('2', 2, 2, 2), ('3-4', 3, 3, 4), ('5-9', 4, 5, 9), ('10-25', 5, 10, 25),
        ('26-50', 6, 26, 50), ('51-250', 7, 51, 250), ('251-1000', 8, 251, 1000),
        ('1000+', 9, 1001, 1e19), ('Null cards', 10, -1e19, 0)
) AS ranges(card_range, range_no, fewest, most)
