-- Every day of every calendar, with a list of the 14 labels that have a sort column.
-- uses: calendar_variants
SELECT variant, calendar_id, Data, [
    {label_column: 'MesNome', label: MesNome, sort_value: MesNum},
    {label_column: 'MesNomeAbrev', label: MesNomeAbrev, sort_value: MesNum},
    {label_column: 'MesAnoNome', label: MesAnoNome, sort_value: MesAnoNum},
    {label_column: 'TrimestreAnoNome', label: TrimestreAnoNome, sort_value: TrimestreAnoNum},
    {label_column: 'DiaSemanaNome', label: DiaSemanaNome, sort_value: DiaSemanaNum},
    {label_column: 'DiaSemanaNomeAbrev', label: DiaSemanaNomeAbrev, sort_value: DiaSemanaNum},
    {label_column: 'SemanaAnoIsoNome', label: SemanaAnoIsoNome, sort_value: SemanaAnoIsoNum},
    {label_column: 'DataAtual', label: DataAtual, sort_value: (Data - DATE '1970-01-01')::INT},
    {label_column: 'SemanaAtual', label: SemanaAtual, sort_value: SemanaAnoIsoNum},
    {label_column: 'MesAtual', label: MesAtual, sort_value: MesAnoNum},
    {label_column: 'TrimestreAtual', label: TrimestreAtual, sort_value: TrimestreAnoNum},
    {label_column: 'AnoAtual', label: AnoAtual, sort_value: Ano},
    {label_column: 'MesFiscalNome', label: MesFiscalNome, sort_value: MesFiscalNum},
    {label_column: 'MesFiscalNomeAbrev', label: MesFiscalNomeAbrev, sort_value: MesFiscalNum}
] AS labels
FROM calendar_variants
