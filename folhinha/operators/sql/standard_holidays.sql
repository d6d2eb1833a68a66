-- The 19 standard holidays of every year, with their correct and their legacy date.
-- uses: easter_years
SELECT
    Ano,
    rule_order,
    Feriado,
    coalesce(make_date(Ano, month_num, day_num), easter + offset_days) AS Data,
    coalesce(make_date(Ano, month_num, day_num), easter_as_written + offset_days) AS written_day,
    if(offset_days IS NULL, 'fixed', 'movable') AS rule_kind
FROM (
    VALUES
        (1, 'Confraternização Universal', 1, 1, NULL),
        (2, 'Aniversário de São Paulo', 1, 25, NULL),
        (3, 'Tiradentes', 4, 21, NULL),
        (4, 'Dia do Trabalho', 5, 1, NULL),
        (5, 'Revolução Constitucionalista', 7, 9, NULL),
        (6, 'Independência do Brasil', 9, 7, NULL),
        (7, 'Nossa Senhora Aparecida', 10, 12, NULL),
        (8, 'Finados', 11, 2, NULL),
        (9, 'Proclamação da República', 11, 15, NULL),
        (10, 'Consciência Negra', 11, 20, NULL),
        (11, 'Véspera de Natal', 12, 24, NULL),
        (12, 'Natal', 12, 25, NULL),
        (13, 'Véspera de Ano Novo', 12, 31, NULL),
        (14, 'Segunda-feira de Carnaval', NULL, NULL, -48),
        (15, 'Terça-feira de Carnaval', NULL, NULL, -47),
        (16, 'Quarta-feira de Cinzas', NULL, NULL, -46),
        (17, 'Sexta-feira Santa', NULL, NULL, -2),
        (18, 'Páscoa', NULL, NULL, 0),
        (19, 'Corpus Christi', NULL, NULL, 60)
) AS rules(rule_order, Feriado, month_num, day_num, offset_days), easter_years
