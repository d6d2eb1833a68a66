-- uses: legacy_order_days
SELECT o_orderkey, DiaSemanaNum, DiaSemanaNome, DiaSemanaNomeAbrev FROM legacy_order_days
