-- uses: unit_holidays
SELECT calendar_id, Ano, Feriado, rule_kind, Data FROM unit_holidays WHERE variant = 'own'
