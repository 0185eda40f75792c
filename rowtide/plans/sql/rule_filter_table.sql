-- The forwarded records of the finished orders of the first hundred customers.
SELECT o_orderkey, to_json({
    'database': 'shop',
    'table': 'orders',
    'columns': [
        o_orderkey::VARCHAR,
        CASE
            WHEN isnan(o_totalprice) THEN 'NaN'
            WHEN isinf(o_totalprice) THEN if(o_totalprice > 0, '+Inf', '-Inf')
            ELSE coalesce(printf('%f', o_totalprice), '')
        END,
        coalesce(strftime(o_orderdate, '%Y-%m-%d %H:%M:%S'), '')
    ]
})::VARCHAR AS record
FROM orders
WHERE o_orderstatus = 'F' AND coalesce(o_custkey, 0) < 100
