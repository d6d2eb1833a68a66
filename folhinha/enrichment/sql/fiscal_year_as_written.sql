-- uses: legacy_order_days
SELECT o_orderkey, AnoFiscal FROM legacy_order_days
