"""DataFrame transformations. The operators share three schemas.

baskets: `basket_id` (unique), `items` (distinct non-null strings in any order), any other columns.
    `items` may also be an unparsed, space-separated string (see `parse_baskets`).
itemsets: `items` (distinct strings in code-point order); once counted, `freq` and `n_baskets`.
rules: `antecedent` (like `items`), `consequent`, and metrics such as `score` or `confidence`.
"""
