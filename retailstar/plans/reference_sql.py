"""DuckDB reference SQL for the deterministic reports, over the landed line tables.

Each constant is one statement over views named ``erp_sale_rows``,
``erp_drop_files`` and ``refresh_runs``. It states a report plainly (clean lines,
the keyed fact and dimensions, then an inner join and a grouping) with DuckDB's
own functions, so it checks the Spark plans, which read each line once and
round from exact integers. DuckDB differs from Spark in a few places, handled
here: string indexes start at 1, ``concat`` skips NULLs (``||`` is used),
``trim`` takes the space explicitly, doubles round through their text form, and
ratios are rounded from integer cents.
"""

from __future__ import annotations

# Money text to cents: the double's shortest text, as a decimal, rounded half away from zero.
_CENTS = "TRY_CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))"
_NUMBER = "CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) END"
_DATE = "CASE WHEN regexp_full_match({x}, ' *[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} *') THEN TRY_CAST(trim({x}, ' ') AS DATE) END"
_MONTHS = "['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro']"


def _round_ratio(num: str, den: str, scale_up: int, places: int, precision: int) -> str:
    """``num / den * scale_up`` rounded half away from zero to ``places``; num, den in cents."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    mult = scale_up * 10**places
    q = f"((2 * abs({n}) * {mult} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    step = "0." + "0" * (places - 1) + "1"
    return f"(CASE WHEN {d} <> 0 THEN TRY_CAST(CAST({signed} AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{places})) END)"


def _pct(num: str, den: str, precision: int = 27) -> str:
    return _round_ratio(num, den, 100, 2, precision)


STAR_CTES = f"""
WITH typed AS (
  SELECT source_file, line_no,
    {_DATE.format(x='data_da_venda')} AS data_venda,
    produto, categoria, marca,
    {_NUMBER.format(x='preco_unitario')} AS preco,
    {_NUMBER.format(x='custo_unitario')} AS custo,
    {_NUMBER.format(x='qtd_vendida')} AS qtd,
    nome_cliente AS cliente, localidade
  FROM erp_sale_rows
),
normalized AS (
  SELECT source_file, line_no, data_venda,
    trim(produto, ' ') AS produto, trim(categoria, ' ') AS categoria, trim(marca, ' ') AS marca,
    TRY_CAST(trunc(qtd) AS INTEGER) AS quantidade,
    {_CENTS.format(x='preco')} AS preco_unitario,
    {_CENTS.format(x='custo')} AS custo_unitario,
    {_CENTS.format(x='preco * qtd')} AS receita,
    {_CENTS.format(x='preco * qtd - custo * qtd')} AS lucro,
    string_split(cliente, ',')[2] || ' ' || string_split(cliente, ',')[1] AS nome_completo,
    string_split(localidade, ' - ')[1] AS pais,
    string_split(localidade, ' - ')[2] AS continente,
    cliente, localidade
  FROM typed WHERE data_venda IS NOT NULL AND qtd IS NOT NULL
),
clean AS (
  SELECT * FROM normalized
  WHERE produto IS NOT NULL AND categoria IS NOT NULL AND marca IS NOT NULL AND quantidade IS NOT NULL
    AND quantidade > 0 AND preco_unitario >= 0 AND custo_unitario >= 0
),
dim_customer AS (
  SELECT DISTINCT md5(trim(nome_completo, ' ')) AS sk_cliente, trim(nome_completo, ' ') AS nome_completo
  FROM clean WHERE nome_completo IS NOT NULL
),
dim_product AS (
  SELECT md5(produto || '|' || categoria || '|' || marca) AS sk_produto, produto, categoria, marca
  FROM (SELECT DISTINCT trim(produto, ' ') AS produto, trim(categoria, ' ') AS categoria, trim(marca, ' ') AS marca FROM clean)
),
dim_location AS (
  SELECT md5(pais || '|' || continente) AS sk_localidade, pais, continente
  FROM (SELECT DISTINCT trim(pais, ' ') AS pais, trim(continente, ' ') AS continente FROM clean
        WHERE pais IS NOT NULL AND continente IS NOT NULL)
),
dim_calendar AS (
  SELECT md5(strftime(data_venda, '%Y-%m-%d')) AS sk_data, data_venda AS data_id,
    CAST(day(data_venda) AS INTEGER) AS dia, CAST(month(data_venda) AS INTEGER) AS mes,
    CAST(year(data_venda) AS INTEGER) AS ano, CAST(quarter(data_venda) AS INTEGER) AS trimestre,
    {_MONTHS}[month(data_venda)] AS nome_mes
  FROM (SELECT DISTINCT data_venda FROM clean)
),
fact AS (
  SELECT
    md5(strftime(data_venda, '%Y-%m-%d')) AS sk_data,
    md5(trim(produto, ' ') || '|' || trim(coalesce(categoria, ''), ' ') || '|' || trim(coalesce(marca, ''), ' ')) AS sk_produto,
    md5(trim(nome_completo, ' ')) AS sk_cliente,
    md5(trim(pais, ' ') || '|' || trim(continente, ' ')) AS sk_localidade,
    quantidade, preco_unitario, custo_unitario, receita, lucro,
    CASE WHEN receita > 0 THEN
      CASE WHEN lucro IS NULL THEN NULL
           WHEN abs(((2 * abs(CAST(lucro * 100 AS BIGINT)) * 10000 + CAST(receita * 100 AS BIGINT)) // (2 * CAST(receita * 100 AS BIGINT)))) > 99999 THEN NULL
           ELSE CAST(CAST(sign(lucro) * ((2 * abs(CAST(lucro * 100 AS BIGINT)) * 10000 + CAST(receita * 100 AS BIGINT)) // (2 * CAST(receita * 100 AS BIGINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))
      END
    ELSE CAST(0 AS DECIMAL(5,2)) END AS margem_percentual,
    CAST(month(data_venda) AS INTEGER) AS mes,
    {_MONTHS}[month(data_venda)] AS nome_mes,
    data_venda, source_file
  FROM clean
)
"""

DIM_CUSTOMER_SQL = STAR_CTES + "SELECT sk_cliente, nome_completo FROM dim_customer"
DIM_PRODUCT_SQL = STAR_CTES + "SELECT sk_produto, produto, categoria, marca FROM dim_product"
DIM_LOCATION_SQL = STAR_CTES + "SELECT sk_localidade, pais, continente FROM dim_location"
DIM_CALENDAR_SQL = STAR_CTES + "SELECT sk_data, data_id, dia, mes, ano, trimestre, nome_mes FROM dim_calendar"
FACT_SALES_SQL = STAR_CTES + """SELECT sk_data, sk_produto, sk_cliente, sk_localidade, quantidade, preco_unitario,
  custo_unitario, receita, lucro, margem_percentual, mes, nome_mes FROM fact"""

_BY_PRODUCT = "FROM fact f JOIN dim_product p ON f.sk_produto = p.sk_produto"
_BY_CUSTOMER = "FROM fact f JOIN dim_customer c ON f.sk_cliente = c.sk_cliente"
_BY_LOCATION = "FROM fact f JOIN dim_location l ON f.sk_localidade = l.sk_localidade"
_BY_CALENDAR = "FROM fact f JOIN dim_calendar t ON f.sk_data = t.sk_data"

TOP_PRODUCTS_REVENUE_SQL = STAR_CTES + f"""SELECT produto, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total {_BY_PRODUCT}
GROUP BY produto ORDER BY receita_total DESC NULLS LAST, produto LIMIT 10"""

TOP_PRODUCTS_PROFIT_SQL = STAR_CTES + f"""SELECT produto, CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total {_BY_PRODUCT}
GROUP BY produto ORDER BY lucro_total DESC NULLS LAST, produto LIMIT 10"""

TOP_PRODUCTS_MARGIN_SQL = STAR_CTES + f"""SELECT produto, receita_total, lucro_total, {_pct('lucro_total', 'receita_total')} AS margem_percentual
FROM (SELECT produto, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total, CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total
      {_BY_PRODUCT} GROUP BY produto) WHERE receita_total > 0
ORDER BY margem_percentual DESC NULLS LAST, produto LIMIT 10"""

REVENUE_BY_CATEGORY_SQL = STAR_CTES + f"""SELECT categoria, CAST(sum(receita) AS DECIMAL(20,2)) AS faturamento {_BY_PRODUCT} GROUP BY categoria"""
REVENUE_BY_BRAND_SQL = STAR_CTES + f"""SELECT marca, CAST(sum(receita) AS DECIMAL(20,2)) AS faturamento {_BY_PRODUCT} GROUP BY marca"""

TOP_CUSTOMERS_SQL = STAR_CTES + f"""SELECT nome_completo, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total {_BY_CUSTOMER}
GROUP BY nome_completo ORDER BY receita_total DESC NULLS LAST, nome_completo LIMIT 10"""

CUSTOMER_SHARE_SQL = STAR_CTES + f"""SELECT nome_completo, receita_cliente, {_pct('receita_cliente', '(SELECT sum(receita) FROM fact)')} AS participacao_percentual
FROM (SELECT nome_completo, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_cliente {_BY_CUSTOMER} GROUP BY nome_completo)"""

REPEAT_CUSTOMERS_SQL = STAR_CTES + f"""SELECT nome_completo, count(DISTINCT f.sk_data) AS dias_compra, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total
{_BY_CUSTOMER} GROUP BY nome_completo HAVING count(DISTINCT f.sk_data) > 1"""

AVERAGE_TICKET_SQL = STAR_CTES + f"""SELECT nome_completo, receita_total, quantidade_compras,
  {_round_ratio('receita_total', 'quantidade_compras', 1, 2, 21)} AS ticket_medio
FROM (SELECT nome_completo, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total, count(*) AS quantidade_compras
      {_BY_CUSTOMER} GROUP BY nome_completo)"""

REVENUE_BY_COUNTRY_SQL = STAR_CTES + f"""SELECT pais, CAST(sum(receita) AS DECIMAL(20,2)) AS faturamento {_BY_LOCATION} GROUP BY pais"""
PROFIT_BY_CONTINENT_SQL = STAR_CTES + f"""SELECT continente, CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total {_BY_LOCATION} GROUP BY continente"""

MARGIN_BY_COUNTRY_SQL = STAR_CTES + f"""SELECT pais, receita_total, lucro_total, {_pct('lucro_total', 'receita_total')} AS margem_percentual
FROM (SELECT pais, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total, CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total
      {_BY_LOCATION} GROUP BY pais) WHERE receita_total > 0"""

_MONTHLY = f"""SELECT t.ano, t.mes, t.nome_mes, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total,
  CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total {_BY_CALENDAR} GROUP BY t.ano, t.mes, t.nome_mes"""

MONTHLY_TREND_SQL = STAR_CTES + _MONTHLY

SEASONALITY_SQL = STAR_CTES + f"""SELECT mes, nome_mes, receita_total,
  {_round_ratio('receita_total', 'receita_n', 1, 6, 14)} AS receita_media
FROM (SELECT t.mes, t.nome_mes, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total, count(receita) AS receita_n
      {_BY_CALENDAR} GROUP BY t.mes, t.nome_mes)"""

MONTH_OVER_MONTH_SQL = STAR_CTES + f""", monthly AS ({_MONTHLY}),
lagged AS (SELECT ano, mes, nome_mes, receita_total, lag(receita_total) OVER (ORDER BY ano, mes) AS receita_mes_anterior FROM monthly)
SELECT ano, mes, nome_mes, receita_total, receita_mes_anterior,
  {_round_ratio('receita_total - receita_mes_anterior', 'receita_mes_anterior', 100, 2, 28)} AS crescimento_mom_percentual
FROM lagged"""

QUARTERLY_REVENUE_SQL = STAR_CTES + f"""SELECT ano, trimestre, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total,
  CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total, count(*) AS linhas {_BY_CALENDAR} GROUP BY ano, trimestre"""

YEAR_OVER_YEAR_SQL = STAR_CTES + f""", monthly AS ({_MONTHLY})
SELECT a.ano, a.mes, a.receita_total, b.receita_total AS receita_ano_anterior,
  {_round_ratio('a.receita_total - b.receita_total', 'b.receita_total', 100, 2, 28)} AS crescimento_yoy_percentual
FROM monthly a LEFT JOIN monthly b ON b.ano = a.ano - 1 AND b.mes = a.mes"""

REVENUE_BY_CATEGORY_MONTH_SQL = STAR_CTES + f"""SELECT p.categoria, t.ano, t.mes, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total,
  CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total
{_BY_PRODUCT} JOIN dim_calendar t ON f.sk_data = t.sk_data GROUP BY p.categoria, t.ano, t.mes"""

PROFIT_BY_COUNTRY_MONTH_SQL = STAR_CTES + f"""SELECT l.pais, t.ano, t.mes, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total,
  CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total
{_BY_LOCATION} JOIN dim_calendar t ON f.sk_data = t.sk_data GROUP BY l.pais, t.ano, t.mes"""

TOP_PRODUCTS_BY_CATEGORY_SQL = STAR_CTES + f"""SELECT categoria, posicao, produto, receita_total FROM (
  SELECT categoria, produto, receita_total,
    CAST(row_number() OVER (PARTITION BY categoria ORDER BY receita_total DESC NULLS LAST, produto) AS INTEGER) AS posicao
  FROM (SELECT categoria, produto, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total {_BY_PRODUCT} GROUP BY categoria, produto))
WHERE posicao <= 3"""

LOSS_MAKING_PRODUCTS_SQL = STAR_CTES + f"""SELECT produto, CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total,
  count(*) FILTER (WHERE lucro < 0) AS linhas_prejuizo, count(*) AS linhas
{_BY_PRODUCT} GROUP BY produto HAVING sum(lucro) < 0"""

BRAND_SHARE_BY_CATEGORY_SQL = STAR_CTES + f"""SELECT categoria, marca, faturamento,
  {_pct('faturamento', 'sum(faturamento) OVER (PARTITION BY categoria)')} AS participacao_percentual
FROM (SELECT categoria, marca, CAST(sum(receita) AS DECIMAL(20,2)) AS faturamento {_BY_PRODUCT} GROUP BY categoria, marca)"""

NEW_CUSTOMERS_BY_MONTH_SQL = STAR_CTES + f""", dated AS (
  SELECT f.sk_cliente, t.ano, t.mes, f.receita, t.data_id FROM fact f JOIN dim_calendar t ON f.sk_data = t.sk_data
  WHERE f.sk_cliente IS NOT NULL),
firsts AS (SELECT sk_cliente, min(data_id) AS d FROM dated GROUP BY sk_cliente)
SELECT d.ano, d.mes, count(DISTINCT d.sk_cliente) AS novos_clientes, CAST(sum(d.receita) AS DECIMAL(20,2)) AS receita_primeiro_mes
FROM dated d JOIN firsts s ON d.sk_cliente = s.sk_cliente AND d.ano = year(s.d) AND d.mes = month(s.d)
GROUP BY d.ano, d.mes"""

CUSTOMER_PRODUCT_TOTALS_SQL = STAR_CTES + """SELECT sk_cliente, sk_produto, CAST(sum(receita) AS DECIMAL(20,2)) AS produto_receita,
  count(*) AS produto_compras FROM fact WHERE sk_cliente IS NOT NULL GROUP BY sk_cliente, sk_produto"""

UNMATCHED_FACT_KEYS_SQL = STAR_CTES + """SELECT 'sk_data' AS key_name, count(*) FILTER (WHERE sk_data IS NULL) AS null_lines,
  CAST(sum(receita) FILTER (WHERE sk_data IS NULL) AS DECIMAL(20,2)) AS receita_sem_chave FROM fact
UNION ALL SELECT 'sk_produto', count(*) FILTER (WHERE sk_produto IS NULL), CAST(sum(receita) FILTER (WHERE sk_produto IS NULL) AS DECIMAL(20,2)) FROM fact
UNION ALL SELECT 'sk_cliente', count(*) FILTER (WHERE sk_cliente IS NULL), CAST(sum(receita) FILTER (WHERE sk_cliente IS NULL) AS DECIMAL(20,2)) FROM fact
UNION ALL SELECT 'sk_localidade', count(*) FILTER (WHERE sk_localidade IS NULL), CAST(sum(receita) FILTER (WHERE sk_localidade IS NULL) AS DECIMAL(20,2)) FROM fact"""

PRODUCT_KEY_VARIANTS_SQL = STAR_CTES + """SELECT produto, count(*) AS variants, count(DISTINCT categoria) AS categorias,
  count(DISTINCT marca) AS marcas FROM dim_product GROUP BY produto HAVING count(*) > 1"""

KEY_AUDIT_SQL = STAR_CTES + """, audit AS (
  SELECT 'dim_customer' AS dimension, sk_cliente AS k FROM dim_customer
  UNION ALL SELECT 'dim_product', sk_produto FROM dim_product
  UNION ALL SELECT 'dim_location', sk_localidade FROM dim_location
  UNION ALL SELECT 'dim_calendar', sk_data FROM dim_calendar),
per_key AS (SELECT dimension, k, count(*) AS n FROM audit GROUP BY dimension, k)
SELECT dimension, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicated_keys FROM per_key GROUP BY dimension"""

QUALITY_REPORT_SQL = STAR_CTES + """, flagged AS (
  SELECT n.*, (data_venda IS NOT NULL AND qtd_present) AS remaining FROM (
    SELECT t.source_file, t.line_no, t.data_venda, t.qtd IS NOT NULL AS qtd_present,
      trim(t.produto, ' ') AS produto, trim(t.categoria, ' ') AS categoria, trim(t.marca, ' ') AS marca,
      TRY_CAST(trunc(t.qtd) AS INTEGER) AS quantidade,
      """ + _CENTS.format(x="t.preco") + """ AS preco_unitario,
      """ + _CENTS.format(x="t.custo") + """ AS custo_unitario
    FROM typed t) n),
kept AS (SELECT * FROM fact),
counts AS (SELECT
  (SELECT count(*) FROM typed) AS lines_read,
  (SELECT count(*) FROM flagged WHERE NOT remaining) AS removed,
  (SELECT count(*) FROM flagged WHERE remaining AND data_venda IS NULL) AS r1,
  (SELECT count(*) FROM flagged WHERE remaining AND produto IS NULL) AS r2,
  (SELECT count(*) FROM flagged WHERE remaining AND categoria IS NULL) AS r3,
  (SELECT count(*) FROM flagged WHERE remaining AND marca IS NULL) AS r4,
  (SELECT count(*) FROM flagged WHERE remaining AND quantidade IS NULL) AS r5,
  (SELECT count(*) FROM flagged WHERE remaining AND coalesce(quantidade > 0, false) = false) AS r6,
  (SELECT count(*) FROM flagged WHERE remaining AND coalesce(preco_unitario >= 0, false) = false) AS r7,
  (SELECT count(*) FROM flagged WHERE remaining AND coalesce(custo_unitario >= 0, false) = false) AS r8,
  (SELECT count(*) FROM clean) AS kept,
  (SELECT count(*) FROM clean WHERE receita IS NULL) AS ro,
  (SELECT count(*) FROM clean WHERE lucro IS NULL) AS lo,
  (SELECT count(*) FROM kept WHERE margem_percentual IS NULL) AS mo)
SELECT * FROM (
  SELECT 'lines_read' AS "check", lines_read AS lines FROM counts
  UNION ALL SELECT 'removed_missing_date_or_quantity', removed FROM counts
  UNION ALL SELECT 'valid_data_venda', r1 FROM counts
  UNION ALL SELECT 'valid_produto', r2 FROM counts
  UNION ALL SELECT 'valid_categoria', r3 FROM counts
  UNION ALL SELECT 'valid_marca', r4 FROM counts
  UNION ALL SELECT 'valid_quantidade', r5 FROM counts
  UNION ALL SELECT 'quantidade_positiva', r6 FROM counts
  UNION ALL SELECT 'preco_valido', r7 FROM counts
  UNION ALL SELECT 'custo_valido', r8 FROM counts
  UNION ALL SELECT 'lines_dropped', lines_read - removed - kept FROM counts
  UNION ALL SELECT 'lines_kept', kept FROM counts
  UNION ALL SELECT 'receita_overflow', ro FROM counts
  UNION ALL SELECT 'lucro_overflow', lo FROM counts
  UNION ALL SELECT 'margem_overflow', mo FROM counts)"""

FILE_INGEST_SUMMARY_SQL = STAR_CTES + """SELECT d.source_file, timezone('UTC', d.landed_at) AS landed_at, coalesce(r.n, 0) AS lines_read,
  coalesce(k.n, 0) AS lines_kept, coalesce(r.n, 0) - coalesce(k.n, 0) AS lines_dropped
FROM erp_drop_files d
LEFT JOIN (SELECT source_file, count(*) AS n FROM erp_sale_rows GROUP BY source_file) r ON r.source_file = d.source_file
LEFT JOIN (SELECT source_file, count(*) AS n FROM clean GROUP BY source_file) k ON k.source_file = d.source_file"""

DUPLICATE_LINES_REPORT_SQL = """SELECT data_da_venda AS data_venda, produto, categoria, preco_unitario, custo_unitario, marca,
  qtd_vendida AS quantidade, nome_cliente AS cliente, localidade, unnamed_9,
  count(*) AS occurrences, count(DISTINCT r.source_file) AS files, min(timezone('UTC', d.landed_at)) AS first_landed_at
FROM erp_sale_rows r JOIN erp_drop_files d ON d.source_file = r.source_file
GROUP BY ALL HAVING count(*) > 1"""

LATE_SALES_BY_MONTH_SQL = STAR_CTES + """SELECT CAST(year(c.data_venda) AS INTEGER) AS ano, CAST(month(c.data_venda) AS INTEGER) AS mes,
  count(*) AS linhas,
  count(*) FILTER (WHERE CAST(timezone('UTC', d.landed_at) AS DATE) - c.data_venda > 7) AS linhas_atrasadas,
  CAST(sum(c.receita) AS DECIMAL(20,2)) AS receita_total,
  CAST(sum(c.receita) FILTER (WHERE CAST(timezone('UTC', d.landed_at) AS DATE) - c.data_venda > 7) AS DECIMAL(20,2)) AS receita_atrasada
FROM clean c JOIN erp_drop_files d ON d.source_file = c.source_file GROUP BY ALL"""

NAME_PARSE_FAILURES_SQL = STAR_CTES + """SELECT field, raw_value, count(*) AS lines, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total FROM (
  SELECT 'cliente' AS field, cliente AS raw_value, receita FROM clean WHERE nome_completo IS NULL
  UNION ALL
  SELECT 'localidade', localidade, receita FROM clean WHERE pais IS NULL OR continente IS NULL)
GROUP BY field, raw_value"""

APPROX_TOP_PRODUCTS_SQL = STAR_CTES + f"""SELECT produto, count(*) AS linhas_aprox {_BY_PRODUCT} GROUP BY produto
HAVING count(*) >= 0.01 * (SELECT count(*) {_BY_PRODUCT})"""

INGEST_RESTART_SQL = """WITH done AS (SELECT run_id, started_at FROM refresh_runs WHERE outcome = 'completed'),
commits AS (
  SELECT f.source_file,
    (SELECT d.run_id FROM done d WHERE d.started_at >= f.landed_at ORDER BY d.started_at, d.run_id LIMIT 1) AS run_id
  FROM erp_drop_files f),
per_file AS (SELECT source_file, count(*) AS n FROM erp_sale_rows GROUP BY source_file)
SELECT d.run_id, CAST(count(c.source_file) AS BIGINT) AS files, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines
FROM done d LEFT JOIN commits c ON c.run_id = d.run_id LEFT JOIN per_file p ON p.source_file = c.source_file
GROUP BY d.run_id"""

def _features_as_of(snapshots: str, label: str) -> str:
    """Features of every customer at each date of ``snapshots``, from all lines dated up to it."""
    return STAR_CTES + f""", snapshots AS ({snapshots}),
known AS (SELECT s.snapshot_date, f.* FROM snapshots s JOIN fact f ON f.data_venda <= s.snapshot_date),
latest AS (SELECT snapshot_date, max(data_venda) AS latest FROM known GROUP BY snapshot_date),
months AS (SELECT snapshot_date, sk_cliente, mes, count(*) AS n FROM known WHERE sk_cliente IS NOT NULL GROUP BY ALL),
regularity AS (SELECT snapshot_date, sk_cliente, CAST(sum(n) AS DOUBLE) / count(*) AS per_month,
    CASE WHEN count(*) > 1 THEN
      sqrt(CAST(count(*) * sum(n * n) - sum(n) * sum(n) AS DOUBLE) / CAST(count(*) * (count(*) - 1) AS DOUBLE)) END AS deviation
  FROM months GROUP BY ALL),
base AS (SELECT snapshot_date, sk_cliente, count(*) AS n, CAST(sum(receita) AS DECIMAL(20,2)) AS r, count(receita) AS rn,
    CAST(sum(quantidade) AS BIGINT) AS q, count(DISTINCT sk_produto) AS p, max(data_venda) AS last, min(data_venda) AS first,
    CAST(sum(margem_percentual) AS DECIMAL(20,2)) AS m, count(margem_percentual) AS mn, CAST(sum(lucro) AS DECIMAL(20,2)) AS l
  FROM known WHERE sk_cliente IS NOT NULL GROUP BY ALL)
SELECT {label.format(columns=f"""b.sk_cliente, n AS total_purchases, coalesce(r, 0) AS total_revenue, q AS total_quantity,
  coalesce({_round_ratio('r', 'rn', 1, 6, 14)}, 0) AS avg_ticket, p AS unique_products, p AS unique_products_count,
  last AS last_purchase_date, first AS first_purchase_date, coalesce({_round_ratio('m', 'mn', 1, 6, 9)}, 0) AS avg_margin,
  coalesce(l, 0) AS total_profit, CAST(latest - last AS INTEGER) AS recency_days, CAST(last - first AS INTEGER) AS customer_lifetime_days,
  CASE WHEN last > first THEN n / ((last - first) / CAST(30 AS DOUBLE)) ELSE CAST(n AS DOUBLE) END AS avg_monthly_purchases,
  CAST(p AS DOUBLE) / n AS category_diversity, p AS n_categories_visited, per_month AS avg_purchases_per_month,
  coalesce(deviation, 0) AS std_purchases_per_month, c.nome_completo""")}
FROM base b JOIN latest USING (snapshot_date) JOIN regularity g ON g.snapshot_date = b.snapshot_date AND g.sk_cliente = b.sk_cliente
JOIN dim_customer c ON c.sk_cliente = b.sk_cliente"""


CUSTOMER_FEATURES_SQL = _features_as_of("SELECT max(data_venda) AS snapshot_date FROM fact", "{columns}")

CUSTOMER_FEATURE_HISTORY_SQL = _features_as_of(
    "SELECT DISTINCT last_day(data_venda) AS snapshot_date FROM fact",
    """b.snapshot_date, {columns},
  CASE WHEN b.snapshot_date + 60 <= (SELECT max(data_venda) FROM fact) THEN CAST(EXISTS (
    SELECT 1 FROM fact n WHERE n.sk_cliente = b.sk_cliente AND n.data_venda > b.snapshot_date AND n.data_venda <= b.snapshot_date + 60
  ) AS INTEGER) END AS label""",
)

CUSTOMER_LABELS_SQL = STAR_CTES + """SELECT sk_cliente, count(*) AS total_purchases,
  CAST((SELECT max(data_venda) FROM fact) - max(data_venda) AS INTEGER) AS recency_days,
  CAST(count(*) > 1 AND (SELECT max(data_venda) FROM fact) - max(data_venda) < 60 AS INTEGER) AS label
FROM fact WHERE sk_cliente IS NOT NULL GROUP BY sk_cliente"""

PRODUCTS_BOUGHT_TOGETHER_SQL = STAR_CTES + f""", bought AS (SELECT DISTINCT f.sk_cliente, p.produto {_BY_PRODUCT} WHERE f.sk_cliente IS NOT NULL),
buyers AS (SELECT produto, count(*) AS n FROM bought GROUP BY produto),
customers AS (SELECT count(DISTINCT sk_cliente) AS n FROM bought),
pairs AS (SELECT a.produto AS produto_a, b.produto AS produto_b, count(*) AS n
  FROM bought a JOIN bought b ON a.sk_cliente = b.sk_cliente AND a.produto < b.produto GROUP BY ALL)
SELECT produto_a, produto_b, a.n AS clientes_a, b.n AS clientes_b, p.n AS clientes_ambos,
  CAST(p.n AS DOUBLE) * c.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN buyers a ON a.produto = produto_a JOIN buyers b ON b.produto = produto_b, customers c WHERE p.n * 100 >= c.n"""

COHORT_RETENTION_SQL = STAR_CTES + f""", buys AS (
  SELECT sk_cliente, data_venda, receita, min(data_venda) OVER (PARTITION BY sk_cliente) AS first FROM fact WHERE sk_cliente IS NOT NULL),
months AS (SELECT CAST(date_trunc('month', first) AS DATE) AS coorte,
    CAST((year(data_venda) - year(first)) * 12 + month(data_venda) - month(first) AS INTEGER) AS meses, sk_cliente, receita FROM buys),
sizes AS (SELECT coorte, count(DISTINCT sk_cliente) AS size FROM months GROUP BY coorte)
SELECT coorte, meses, size AS clientes_coorte, active AS clientes_ativos, {_pct('active', 'size', 5)} AS retencao_percentual, receita_total
FROM (SELECT coorte, meses, count(DISTINCT sk_cliente) AS active, CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total
      FROM months GROUP BY coorte, meses) JOIN sizes USING (coorte)"""

PROFIT_BRIDGE_SQL = STAR_CTES + """, y AS (
  SELECT categoria, produto, CAST(year(data_venda) AS INTEGER) AS ano, sum(quantidade) AS q, sum(receita) AS r, sum(lucro) AS l
  FROM clean WHERE receita IS NOT NULL AND lucro IS NOT NULL GROUP BY ALL),
later AS (SELECT DISTINCT ano FROM y WHERE ano - 1 IN (SELECT ano FROM y)),
pairs AS (
  SELECT k.categoria, k.produto, k.ano, a.q AS q0, a.r AS r0, a.l AS l0, b.q AS q1, b.r AS r1, b.l AS l1
  FROM (SELECT DISTINCT categoria, produto, later.ano FROM y, later) k
  LEFT JOIN y a ON a.categoria = k.categoria AND a.produto = k.produto AND a.ano = k.ano - 1
  LEFT JOIN y b ON b.categoria = k.categoria AND b.produto = k.produto AND b.ano = k.ano
  WHERE a.q IS NOT NULL OR b.q IS NOT NULL)
SELECT categoria, ano, CAST(coalesce(sum(l0), 0) AS DECIMAL(20,2)) AS lucro_anterior, CAST(coalesce(sum(l1), 0) AS DECIMAL(20,2)) AS lucro_total,
  coalesce(sum((q1 - q0) * (CAST(l0 AS DOUBLE) / q0)), 0) AS efeito_volume,
  coalesce(sum((CAST(r1 AS DOUBLE) / q1 - CAST(r0 AS DOUBLE) / q0) * q1), 0) AS efeito_preco,
  coalesce(sum((CAST(r0 - l0 AS DOUBLE) / q0 - CAST(r1 - l1 AS DOUBLE) / q1) * q1), 0) AS efeito_custo,
  CAST(coalesce(sum(l1) FILTER (WHERE q0 IS NULL), 0) AS DECIMAL(20,2)) AS produtos_novos,
  CAST(coalesce(-sum(l0) FILTER (WHERE q1 IS NULL), 0) AS DECIMAL(20,2)) AS produtos_descontinuados
FROM pairs GROUP BY categoria, ano"""

SUSPECT_PRICES_SQL = STAR_CTES + """, ranked AS (
  SELECT produto, preco_unitario AS p, custo_unitario AS c, count(*) OVER (PARTITION BY produto) AS n,
    row_number() OVER (PARTITION BY produto ORDER BY preco_unitario) AS kp, row_number() OVER (PARTITION BY produto ORDER BY custo_unitario) AS kc
  FROM clean),
usual AS (
  SELECT produto,
    CAST((max(p) FILTER (WHERE kp = (n + 1) // 2) + max(p) FILTER (WHERE kp = n // 2 + 1)) * 0.5 AS DECIMAL(11,3)) AS preco_usual,
    CAST((max(c) FILTER (WHERE kc = (n + 1) // 2) + max(c) FILTER (WHERE kc = n // 2 + 1)) * 0.5 AS DECIMAL(11,3)) AS custo_usual
  FROM ranked WHERE n >= 5 GROUP BY produto)
SELECT * FROM (
  SELECT source_file, line_no, produto, preco_unitario, preco_usual, custo_unitario, custo_usual, receita, list_filter([
      CASE WHEN preco_unitario > 5 * preco_usual THEN 'preco_alto' END, CASE WHEN 5 * preco_unitario < preco_usual THEN 'preco_baixo' END,
      CASE WHEN custo_unitario > 5 * custo_usual THEN 'custo_alto' END, CASE WHEN 5 * custo_unitario < custo_usual THEN 'custo_baixo' END
    ], lambda r: r IS NOT NULL) AS motivos
  FROM clean JOIN usual USING (produto)) WHERE len(motivos) > 0"""

QUARANTINED_LINES_SQL = STAR_CTES + """, judged AS (
  SELECT t.source_file, t.line_no, list_filter([
      CASE WHEN t.data_venda IS NULL THEN 'valid_data_venda' END,
      CASE WHEN t.produto IS NULL THEN 'valid_produto' END,
      CASE WHEN t.categoria IS NULL THEN 'valid_categoria' END,
      CASE WHEN t.marca IS NULL THEN 'valid_marca' END,
      CASE WHEN TRY_CAST(trunc(t.qtd) AS INTEGER) IS NULL THEN 'valid_quantidade' END,
      CASE WHEN coalesce(TRY_CAST(trunc(t.qtd) AS INTEGER) <= 0, true) THEN 'quantidade_positiva' END,
      CASE WHEN coalesce(""" + _CENTS.format(x="t.preco") + """ < 0, true) THEN 'preco_valido' END,
      CASE WHEN coalesce(""" + _CENTS.format(x="t.custo") + """ < 0, true) THEN 'custo_valido' END], lambda r: r IS NOT NULL) AS regras
  FROM typed t)
SELECT r.*, j.regras FROM erp_sale_rows r JOIN judged j ON j.source_file = r.source_file AND j.line_no = r.line_no WHERE len(j.regras) > 0"""

CUSTOMER_ACTIVITY_HISTORY_SQL = STAR_CTES + """, done AS (
  SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS k, started_at FROM refresh_runs WHERE outcome = 'completed'),
commits AS (SELECT f.source_file, min(d.k) AS k FROM erp_drop_files f JOIN done d ON d.started_at >= f.landed_at GROUP BY f.source_file),
merged AS (SELECT k, trim(nome_completo, ' ') AS nome_completo, data_venda, receita
  FROM clean JOIN commits USING (source_file) WHERE nome_completo IS NOT NULL),
touched AS (SELECT DISTINCT k, nome_completo FROM merged)
SELECT d.run_id, md5(t.nome_completo) AS sk_cliente, t.nome_completo, min(m.data_venda) AS first_purchase, max(m.data_venda) AS last_purchase,
  count(*) AS linhas, CAST(sum(m.receita) AS DECIMAL(20,2)) AS receita_total, nullif(count(*) FILTER (WHERE m.k < t.k), 0) AS linhas_anterior,
  CAST(sum(m.receita) FILTER (WHERE m.k < t.k) AS DECIMAL(20,2)) AS receita_anterior
FROM touched t JOIN merged m ON m.nome_completo = t.nome_completo AND m.k <= t.k JOIN done d ON d.k = t.k
GROUP BY d.run_id, t.nome_completo"""

#: Query name -> reference SQL, for the reports whose result SQL can state.
REFERENCE_SQL = {
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_calendar": DIM_CALENDAR_SQL,
    "fact_sales": FACT_SALES_SQL,
    "top_products_revenue": TOP_PRODUCTS_REVENUE_SQL,
    "top_products_profit": TOP_PRODUCTS_PROFIT_SQL,
    "top_products_margin": TOP_PRODUCTS_MARGIN_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "revenue_by_brand": REVENUE_BY_BRAND_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_share": CUSTOMER_SHARE_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "average_ticket": AVERAGE_TICKET_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "profit_by_continent": PROFIT_BY_CONTINENT_SQL,
    "margin_by_country": MARGIN_BY_COUNTRY_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "seasonality": SEASONALITY_SQL,
    "month_over_month": MONTH_OVER_MONTH_SQL,
    "quarterly_revenue": QUARTERLY_REVENUE_SQL,
    "year_over_year": YEAR_OVER_YEAR_SQL,
    "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH_SQL,
    "profit_by_country_month": PROFIT_BY_COUNTRY_MONTH_SQL,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY_SQL,
    "loss_making_products": LOSS_MAKING_PRODUCTS_SQL,
    "brand_share_by_category": BRAND_SHARE_BY_CATEGORY_SQL,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH_SQL,
    "customer_product_totals": CUSTOMER_PRODUCT_TOTALS_SQL,
    "unmatched_fact_keys": UNMATCHED_FACT_KEYS_SQL,
    "product_key_variants": PRODUCT_KEY_VARIANTS_SQL,
    "key_audit": KEY_AUDIT_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "file_ingest_summary": FILE_INGEST_SUMMARY_SQL,
    "duplicate_lines_report": DUPLICATE_LINES_REPORT_SQL,
    "late_sales_by_month": LATE_SALES_BY_MONTH_SQL,
    "name_parse_failures": NAME_PARSE_FAILURES_SQL,
    "approx_top_products": APPROX_TOP_PRODUCTS_SQL,
    "ingest_restart": INGEST_RESTART_SQL,
    "customer_features": CUSTOMER_FEATURES_SQL,
    "customer_feature_history": CUSTOMER_FEATURE_HISTORY_SQL,
    "customer_labels": CUSTOMER_LABELS_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "quarantined_lines": QUARANTINED_LINES_SQL,
    "suspect_prices": SUSPECT_PRICES_SQL,
    "customer_activity_history": CUSTOMER_ACTIVITY_HISTORY_SQL,
}
