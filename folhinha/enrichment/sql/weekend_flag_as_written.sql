-- uses: legacy_order_days
SELECT o_orderkey, E_FinalSemana FROM legacy_order_days
