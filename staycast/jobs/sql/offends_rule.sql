-- Whether the value written as text lies outside the range or set of the rule in the same row.
text IS NOT NULL AND CASE
    WHEN rule_kind = 'be_between' THEN coalesce(
        NOT isnan(min_value)
            AND if(strict_min, try_cast(text AS DOUBLE) <= min_value, try_cast(text AS DOUBLE) < min_value)
        OR NOT isnan(max_value)
            AND if(strict_max, try_cast(text AS DOUBLE) >= max_value, try_cast(text AS DOUBLE) > max_value), false)
    WHEN rule_kind IN ('be_in_set', 'distinct_in_set') THEN NOT coalesce(
        if(is_numeric, list_contains(try_cast(value_set AS DOUBLE[]), try_cast(text AS DOUBLE)),
           list_contains(value_set, text)), false)
    ELSE false END
