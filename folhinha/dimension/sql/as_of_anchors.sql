SELECT DISTINCT
    run_id,
    run_at::DATE AS today,
    month(run_at)::INT AS mes_atual,
    year(run_at)::INT AS ano_atual,
    ano_atual * 100 + mes_atual AS mes_ano_num_atual,
    ano_atual * 100 + quarter(run_at)::INT AS trimestre_ano_num_atual,
    week(run_at)::INT AS semana_iso_num_atual,
    isoyear(run_at)::INT AS ano_iso_num_atual,
    yearweek(run_at)::INT AS semana_ano_iso_num_atual
FROM refresh_runs
