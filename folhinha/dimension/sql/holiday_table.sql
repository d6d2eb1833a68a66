-- uses: standard_holidays, easter_dates
SELECT Ano, rule_order, Feriado, Data FROM standard_holidays SEMI JOIN easter_dates USING (Ano)
