-- Clean order lines of clean orders and clean parts.
SELECT l_orderkey AS order_key, l_linenumber AS line_number, l_extendedprice AS price,
       CASE l_returnflag WHEN 'R' THEN 'RETURNED' WHEN 'A' THEN 'ACCEPTED' WHEN 'N' THEN 'NONE' END AS return_label,
       CAST(l_shipdate AS DATE) AS ship_date, CAST(o_orderdate AS DATE) AS order_date, o_orderpriority AS order_priority,
       p_partkey AS part_key, p_name AS part_name, p_type AS part_type
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
WHERE l_extendedprice IS NOT NULL AND o_orderpriority <> '4-NOT SPECIFIED' AND p_type IS NOT NULL
