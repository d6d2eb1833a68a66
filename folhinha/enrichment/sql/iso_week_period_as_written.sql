-- uses: legacy_order_days
SELECT o_orderkey, SemanaAnoIsoNum, SemanaAnoIsoNome FROM legacy_order_days
