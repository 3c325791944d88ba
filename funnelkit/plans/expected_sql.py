"""Independent SQL statements of what the funnel queries return.

Each constant is a complete DuckDB query over the landed tables registered as
views under their own names (leads, appointments, gross_sales, ...).  They are
written the plain way — windows for latest records, an OR join with a
substring test for contact matching — so they check the Spark plans, which
compute the same results with keyed joins and aggregates.
"""

from funnelkit import rules


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _parse(col: str) -> str:
    """Wall clock of ISO text (offset ignored) or dd/MM/yyyy HH:mm text."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ].*)?') "
        f"THEN try_cast(replace(substr({col}, 1, 19), 'T', ' ') AS TIMESTAMP) "
        f"ELSE try_strptime(trim({col}), '%d/%m/%Y %H:%M') END)"
    )


def _clean_phone(col: str) -> str:
    return f"regexp_replace(regexp_replace(coalesce({col}, ''), '[^0-9]', '', 'g'), '^55', '')"


def _category(content: str, message: str, source: str) -> str:
    def by_keyword(col: str) -> str:
        whens = " ".join(
            f"WHEN contains(lower({col}), lower('{k.replace(chr(39), chr(39) * 2)}')) THEN '{c}'"
            for k, c in rules.CATEGORY_KEYWORDS
        )
        return f"coalesce(CASE {whens} END, 'Indefinido')"

    fields = {"source": source, "message": message}
    fallbacks = " ".join(
        f"WHEN {fields[f]} = '{v}' THEN '{c}'" for f, v, c in rules.CATEGORY_FALLBACKS
    )
    first = f"(CASE WHEN {by_keyword(content)} <> 'Indefinido' THEN {by_keyword(content)} ELSE {by_keyword(message)} END)"
    with_fallback = f"(CASE WHEN {first} = 'Indefinido' THEN coalesce(CASE {fallbacks} END, 'Indefinido') ELSE {first} END)"
    return (
        f"(CASE WHEN {with_fallback} = 'Preenchimento' AND coalesce(contains({content}, 'preenchimentocorporal'), false) "
        f"THEN 'Preenchimento Corporal' ELSE {with_fallback} END)"
    )


LEADS_LATEST_CTE = f"""
leads_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY loaded_at DESC, seq DESC) AS rn FROM leads
),
leads_latest AS (
    SELECT lead_id, name, email, telephone AS phone, message, store['name'] AS store,
           source['title'] AS source, status['label'] AS status, utm_source, utm_medium, utm_term,
           utm_content, utm_campaign, search_term, {_parse('created_at')} AS entered_at,
           day({_parse('created_at')}) AS entry_day, month({_parse('created_at')}) AS entry_month,
           dayname({_parse('created_at')}) AS entry_weekday, loaded_at, seq
    FROM leads_ranked WHERE rn = 1
)"""

APPOINTMENTS_FLAT_CTE = f"""
appts_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY loaded_at DESC, seq DESC) AS rn
    FROM appointments
),
appts_flat AS (
    SELECT appointment_id, customer['id'] AS customer_id, customer['email'] AS email,
           list_filter(list_transform(customer['telephones'], lambda t: t['number']), lambda n: n IS NOT NULL) AS phones,
           store['name'] AS store, procedure['name'] AS procedure, status['label'] AS status,
           {_parse('start_date')} AS starts_at,
           CASE WHEN coalesce(oldest_parent['created_by']['name'], '') <> '' THEN oldest_parent['created_by']['name']
                WHEN coalesce(created_by['name'], '') <> '' THEN created_by['name']
                ELSE '{rules.NO_AGENT}' END AS first_agent,
           CASE WHEN coalesce(oldest_parent['created_at'], '') <> '' THEN {_parse("oldest_parent['created_at']")}
                ELSE {_parse('updated_at')} END AS first_booked_at,
           seq
    FROM appts_ranked WHERE rn = 1
)"""

SALES_FLAT_CTE = f"""
sales_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY loaded_at DESC, seq DESC) AS rn FROM gross_sales
),
sales_flat AS (
    SELECT quote_id, status, status_label, store['name'] AS store, created_by['name'] AS consultant,
           {_parse('customer_signed_at')} AS signed_at,
           CAST(CAST(coalesce(bill['chargable_total'], 0) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS net_value,
           CASE WHEN len(bill['items']) > 0 THEN split_part(
               array_to_string(list_transform(bill['items'], lambda i: coalesce(i['description'], 'None') || ' (Q:'), '; '),
               '(', 1) END AS first_item,
           customer['taxvat'] AS taxvat, customer['occupation']['title'] AS occupation,
           list_filter(list_transform(customer['telephones'], lambda t: t['number']), lambda n: n IS NOT NULL) AS phones,
           seq
    FROM sales_ranked WHERE rn = 1
),
valid_sales AS (
    SELECT * FROM sales_flat
    WHERE status = '{rules.SALE_COMPLETED_STATUS}'
      AND consultant IS DISTINCT FROM '{rules.BACK_OFFICE_SELLER}'
      AND store IS DISTINCT FROM '{rules.EXCLUDED_SALE_STORE}'
)"""

_FUNNEL_CTES = f"""
{LEADS_LATEST_CTE},
{APPOINTMENTS_FLAT_CTE},
{SALES_FLAT_CTE},
lead_keys AS (
    SELECT lead_id, {_clean_phone('phone')} AS cp, CASE WHEN email <> '' THEN email END AS ek FROM leads_latest
),
funnel_appts AS (
    SELECT *, CASE WHEN status = 'Atendido' THEN 0 ELSE 1 END AS tier,
           list_filter(list_transform(phones, lambda p: {_clean_phone('p')}), lambda p: p <> '') AS clean_phones
    FROM appts_flat
    WHERE procedure IN ({_quoted(rules.EVAL_15)})
      AND status IN ({_quoted(rules.COHORTS['funnel_attended'][0] + rules.COHORTS['funnel_other'][0])})
),
appt_phone AS (SELECT *, unnest(clean_phones) AS p FROM funnel_appts),
appt_match AS (
    SELECT l.lead_id, a.tier, a.seq, a.appointment_id, a.starts_at, a.procedure, a.status, a.store
    FROM lead_keys l JOIN funnel_appts a ON l.ek = a.email
    UNION ALL
    SELECT l.lead_id, a.tier, a.seq, a.appointment_id, a.starts_at, a.procedure, a.status, a.store
    FROM lead_keys l JOIN appt_phone a
      ON (length(l.cp) >= 8 AND contains(a.p, l.cp)) OR (length(l.cp) BETWEEN 1 AND 7 AND a.p = l.cp)
),
best_attended AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY seq) AS rn
                   FROM appt_match WHERE tier = 0) WHERE rn = 1
),
best_appt AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY tier, seq) AS rn FROM appt_match)
    WHERE rn = 1
),
totals AS (
    SELECT taxvat, sum(net_value) AS customer_total, count(DISTINCT quote_id) AS number_of_quotes
    FROM valid_sales WHERE taxvat IS NOT NULL GROUP BY taxvat
),
sale_phone AS (
    SELECT *, unnest(list_filter(list_transform(phones, lambda p: {_clean_phone('p')}), lambda p: p <> '')) AS p
    FROM valid_sales
),
best_sale AS (
    SELECT * FROM (
        SELECT l.lead_id, s.quote_id, s.store, s.signed_at, s.net_value, s.taxvat, s.seq,
               row_number() OVER (PARTITION BY l.lead_id ORDER BY s.seq) AS rn
        FROM lead_keys l JOIN sale_phone s ON l.cp <> '' AND s.p = l.cp
    ) WHERE rn = 1
),
funnel AS (
    SELECT l.lead_id, k.ek AS email, k.cp AS clean_phone, l.store, l.source,
           {_category('l.utm_content', 'l.message', 'l.source')} AS category,
           l.entered_at, l.entry_month, a.tier AS match_tier, a.appointment_id,
           a.starts_at AS appointment_date, a.procedure AS appointment_procedure,
           coalesce(a.status, '{rules.NOT_IN_AGENDA}') AS appointment_status, a.store AS appointment_store,
           s.quote_id, s.store AS sale_store, s.signed_at AS sale_date, s.net_value AS first_quote,
           t.customer_total, t.number_of_quotes, s.quote_id IS NOT NULL AS purchased,
           CAST(floor(date_diff('second', l.entered_at, s.signed_at) / 86400) AS BIGINT) AS days_to_purchase
    FROM leads_latest l
    JOIN lead_keys k USING (lead_id)
    LEFT JOIN best_appt a USING (lead_id)
    LEFT JOIN best_sale s USING (lead_id)
    LEFT JOIN totals t ON t.taxvat = s.taxvat
)"""

LEADS_LATEST = f"WITH {LEADS_LATEST_CTE} SELECT * FROM leads_latest"

LEAD_PHONE_KEYS = f"""WITH {LEADS_LATEST_CTE}
SELECT lead_id, phone AS raw_phone, {_clean_phone('phone')} AS clean_phone,
       length({_clean_phone('phone')}) BETWEEN 10 AND 11 AS has_area_code,
       CASE WHEN email <> '' THEN email END AS email_key
FROM leads_latest"""

LEAD_CATEGORIES = f"""WITH {LEADS_LATEST_CTE}
SELECT lead_id, {_category('utm_content', 'message', 'source')} AS category FROM leads_latest"""

MARKETING_FUNNEL = f"WITH {_FUNNEL_CTES} SELECT * FROM funnel"

LEAD_AGENDA_STATUS = f"""WITH {_FUNNEL_CTES}
SELECT lead_id, match_tier, appointment_id, appointment_date, appointment_procedure, appointment_status,
       appointment_store FROM funnel"""

LEAD_ATTENDED_MATCH = f"""WITH {_FUNNEL_CTES}
SELECT l.lead_id, b.appointment_id, b.starts_at AS appointment_date, b.procedure AS appointment_procedure,
       b.status AS appointment_status, b.store AS appointment_store
FROM leads_latest l LEFT JOIN best_attended b USING (lead_id)"""

LEAD_PURCHASE_MATCH = f"""WITH {_FUNNEL_CTES}
SELECT lead_id, quote_id, sale_store, sale_date, first_quote, customer_total, number_of_quotes, purchased
FROM funnel"""

UNMATCHED_LEADS = f"""WITH {_FUNNEL_CTES}
SELECT l.lead_id, l.name, l.email, l.phone, l.store, l.source, l.entered_at
FROM leads_latest l JOIN funnel f USING (lead_id) WHERE f.match_tier IS NULL"""

FUNNEL_SUMMARY = f"""WITH {_FUNNEL_CTES}
SELECT count(*) AS leads,
       count(*) FILTER (WHERE appointment_status = '{rules.NOT_IN_AGENDA}') AS not_found,
       round(100.0 * count(*) FILTER (WHERE appointment_status = '{rules.NOT_IN_AGENDA}') / nullif(count(*), 0), 2) AS not_found_pct,
       count(*) FILTER (WHERE match_tier = 1) AS other_status,
       round(100.0 * count(*) FILTER (WHERE match_tier = 1) / nullif(count(*), 0), 2) AS other_status_pct,
       count(*) FILTER (WHERE match_tier = 0) AS attended,
       round(100.0 * count(*) FILTER (WHERE match_tier = 0) / nullif(count(*), 0), 2) AS attended_pct,
       count(*) FILTER (WHERE purchased) AS buyers,
       round(100.0 * count(*) FILTER (WHERE purchased) / nullif(count(*), 0), 2) AS buyers_pct,
       CAST(coalesce(sum(first_quote) FILTER (WHERE purchased), 0) AS DECIMAL(18, 2)) AS revenue
FROM funnel"""

FUNNEL_BUYERS_BY = f"""WITH {_FUNNEL_CTES}
SELECT 'category' AS dimension, coalesce(category, '') AS value, count(*) AS buyers,
       CAST(sum(first_quote) AS DECIMAL(18, 2)) AS revenue
FROM funnel WHERE purchased GROUP BY 2
UNION ALL
SELECT 'source', coalesce(source, ''), count(*), CAST(sum(first_quote) AS DECIMAL(18, 2))
FROM funnel WHERE purchased GROUP BY 2"""

FUNNEL_BUYER_SPLIT = f"""WITH {_FUNNEL_CTES}
SELECT 'category' AS dimension, coalesce(category, '') AS value, purchased, count(*) AS leads,
       CAST(coalesce(sum(customer_total), 0) AS DECIMAL(18, 2)) AS customer_total
FROM funnel GROUP BY 2, 3
UNION ALL
SELECT 'source', coalesce(source, ''), purchased, count(*), CAST(coalesce(sum(customer_total), 0) AS DECIMAL(18, 2))
FROM funnel GROUP BY 2, 3"""


# ----------------------------------------------------------------- landing


def _normalize(col: str) -> str:
    """Trim, collapse spaces, strip accents to ASCII and title-case letter runs."""
    folded = (
        f"regexp_replace(strip_accents(trim(regexp_replace(coalesce({col}, ''), '\\s+', ' ', 'g'))), "
        f"'[^\\x00-\\x7F]', '', 'g')"
    )
    return (
        f"array_to_string(list_transform(regexp_extract_all(lower({folded}), '[a-z]+|[^a-z]+'), "
        f"lambda t: upper(left(t, 1)) || substr(t, 2)), '')"
    )


APPOINTMENTS_FLAT = f"""WITH appts_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY loaded_at DESC, seq DESC) AS rn
    FROM appointments
), chosen AS (
    SELECT *,
           CASE WHEN coalesce(oldest_parent['created_by']['name'], '') <> '' THEN oldest_parent['created_by']
                WHEN coalesce(created_by['name'], '') <> '' THEN created_by END AS booker,
           list_filter(list_transform(customer['telephones'], lambda t: t['number']), lambda n: n IS NOT NULL) AS phone_list
    FROM appts_ranked WHERE rn = 1
)
SELECT appointment_id, customer['id'] AS customer_id, customer['name'] AS customer_name, customer['email'] AS email,
       coalesce(phone_list, CAST([] AS VARCHAR[])) AS phones,
       coalesce(array_to_string(phone_list, ', '), '') AS phones_text,
       store['name'] AS store, procedure['name'] AS procedure, procedure['group_label'] AS procedure_group,
       status['label'] AS status, status['code'] AS status_code, {_parse('start_date')} AS starts_at,
       coalesce(booker['name'], '{rules.NO_AGENT}') AS first_agent,
       coalesce(nullif(booker['group']['name'], ''), '{rules.NO_AGENT}') AS first_agent_group,
       CASE WHEN coalesce(oldest_parent['created_at'], '') <> '' THEN {_parse("oldest_parent['created_at']")}
            ELSE {_parse('updated_at')} END AS first_booked_at,
       coalesce(array_to_string(list_filter(list_transform(comments, lambda c: c['comment']), lambda c: c IS NOT NULL), '; '), '') AS comments_text,
       coalesce(before_photo_url <> '', false) AS has_before_photo,
       coalesce(after_photo_url <> '', false) AS has_after_photo,
       seq
FROM chosen"""

APPOINTMENT_COHORTS = f"""WITH {APPOINTMENTS_FLAT_CTE}
SELECT appointment_id,
       coalesce(status IN ('Atendido', 'Falta') AND procedure IN ({_quoted(rules.EVAL_2)}), false) AS booked,
       coalesce(status = 'Atendido' AND procedure IN ({_quoted(rules.EVAL_2)}), false) AS attended,
       coalesce(status IN ('Agendado', 'Confirmado') AND procedure IN ({_quoted(rules.EVAL_2)}), false) AS upcoming,
       coalesce(status IN ('Agendado', 'Atendido', 'Confirmado', 'Aguardando', 'Falta')
                AND procedure IN ({_quoted(rules.EVAL_2)}), false) AS agent_credited,
       coalesce(status = 'Atendido' AND procedure IN ({_quoted(rules.EVAL_15)}), false) AS funnel_attended,
       coalesce(status IN ('Agendado', 'Falta', 'Cancelado', 'Abandono', 'Confirmado')
                AND procedure IN ({_quoted(rules.EVAL_15)}), false) AS funnel_other
FROM appts_flat"""

APPOINTMENT_FLAGS = f"""WITH {APPOINTMENTS_FLAT_CTE}
SELECT appointment_id,
       coalesce(contains(upper(procedure), 'AVALIAÇÃO'), false) AS is_evaluation,
       coalesce(contains(lower(status), 'atendido') OR contains(lower(status), 'falta'), false) AS is_booked,
       coalesce(contains(lower(status), 'atendido'), false) AS is_attended,
       coalesce(contains(lower(status), 'agendado'), false) AS is_scheduled,
       coalesce(contains(lower(status), 'falta') OR contains(lower(status), 'cancelado'), false) AS is_missed
FROM appts_flat"""

SALES_FLAT = f"""WITH sales_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY loaded_at DESC, seq DESC) AS rn FROM gross_sales
), texts AS (
    SELECT *,
           CASE WHEN len(bill['items']) > 0 THEN array_to_string(list_transform(bill['items'], lambda i:
               coalesce(i['description'], 'None') || ' (Q:' || coalesce(CAST(i['quantity'] AS VARCHAR), 'None') ||
               ', V:' || coalesce(CAST(i['amount'] AS VARCHAR), 'None') ||
               ', D:' || coalesce(CAST(i['discount_amount'] AS VARCHAR), 'None') ||
               ' - ' || coalesce(CAST(i['discount_percentage'] AS VARCHAR), 'None') || '%)'), '; ') END AS items_text
    FROM sales_ranked WHERE rn = 1
)
SELECT quote_id, status, status_label, store['name'] AS store, created_by['name'] AS consultant,
       CASE WHEN len(list_filter(list_transform(evaluations, lambda e: e['employee']['name']), lambda n: n IS NOT NULL)) > 0
            THEN array_to_string(list_transform(evaluations, lambda e: e['employee']['name']), ', ') END AS evaluators,
       {_parse('customer_signed_at')} AS signed_at, {_parse('created_at')} AS created_ts,
       CAST(CAST(coalesce(bill['chargable_total'], 0) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS net_value,
       items_text, split_part(items_text, '(', 1) AS first_item,
       coalesce(list_filter(list_transform(bill['items'], lambda i: i['procedure']['group_label']), lambda g: g IS NOT NULL),
                CAST([] AS VARCHAR[])) AS procedure_groups,
       customer['name'] AS customer_name, customer['email'] AS email, customer['taxvat'] AS taxvat,
       customer['occupation']['title'] AS occupation,
       coalesce(list_filter(list_transform(customer['telephones'], lambda t: t['number']), lambda n: n IS NOT NULL),
                CAST([] AS VARCHAR[])) AS phones,
       seq
FROM texts"""

AGENT_LEADS_FLAT = f"""WITH typed AS (
    SELECT {_normalize('name')} AS agent, shift_number, report_start, report_end,
           coalesce(messages_count, 0) AS messages_count, coalesce(unique_messages_count, 0) AS unique_messages_count,
           success_rate, messages_count_by_status AS entries, loaded_at
    FROM agent_leads
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY agent, shift_number, report_start, report_end ORDER BY loaded_at DESC) AS rn
    FROM typed
), coded AS (
    SELECT agent, shift_number, report_start, report_end, messages_count, unique_messages_count, success_rate,
           list_transform(entries, lambda e, i: {{'code': e['code'], 'pos': i,
               'n': CASE WHEN regexp_full_match(coalesce(e['label'], ''), '[0-9]+') THEN CAST(e['label'] AS BIGINT) ELSE 0 END}}) AS coded
    FROM ranked WHERE rn = 1
)
SELECT agent, shift_number, report_start, report_end, messages_count, unique_messages_count, success_rate,
       coalesce((SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'agd' ORDER BY pos DESC LIMIT 1), 0)
     + coalesce((SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'jag' ORDER BY pos DESC LIMIT 1), 0)
       AS bookings_by_lead
FROM coded"""

PENDING_QUOTES_FLAT = f"""SELECT quote_id, {_parse('created_at')} AS created_ts, {_parse('expiration_date')} AS expires_at,
       status_label, store['name'] AS store, created_by['name'] AS consultant,
       CAST(round_even(CAST(subtotal AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS subtotal,
       CAST(round_even(CAST(discount_amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS discount,
       CAST(round_even(CAST(total AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS total,
       nullif(array_to_string(list_filter(list_transform(procedures, lambda p: p['name']), lambda n: n <> ''), ', '), '') AS procedure_names,
       nullif(array_to_string(list_filter(list_transform(procedures, lambda p: p['group_label']), lambda n: n <> ''), ', '), '') AS procedure_groups,
       customer['name'] AS customer_name, customer['email'] AS email, customer['primary_telephone'] AS phone,
       coalesce(nullif(array_to_string(list_filter([customer['address']['street'], customer['address']['number'],
           customer['address']['additional'], customer['address']['neighborhood'], customer['address']['city'],
           customer['address']['state']['name'], customer['address']['postcode']], lambda p: p <> ''), ', '), ''),
           nullif(customer['address_line'], '')) AS address
FROM pending_quotes"""


# ------------------------------------------------------------- dashboards

LEADS_BY_DIMENSION = f"""WITH {LEADS_LATEST_CTE}
SELECT 'day' AS dimension, strftime(CAST(entered_at AS DATE), '%Y-%m-%d') AS value, count(*) AS leads
FROM leads_latest WHERE entered_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'store', store, count(*) FROM leads_latest WHERE store IS NOT NULL GROUP BY 2
UNION ALL SELECT 'source', source, count(*) FROM leads_latest WHERE source IS NOT NULL GROUP BY 2
UNION ALL SELECT 'status', status, count(*) FROM leads_latest WHERE status IS NOT NULL GROUP BY 2"""

LEAD_CONVERSION_PAID = f"""WITH {LEADS_LATEST_CTE}
SELECT store, source, count(DISTINCT lead_id) AS leads,
       round(100.0 * count(*) FILTER (WHERE status = '{rules.CONVERTED_STATUS}') / count(*), 2) AS converted_pct
FROM leads_latest WHERE source IN ({_quoted(rules.PAID_SOURCES)}) AND store IS NOT NULL GROUP BY store, source"""

ADS_LEADS_BY_MONTH = f"""WITH {LEADS_LATEST_CTE}
SELECT month(entered_at) AS month, count(*) FILTER (WHERE source = 'Google Pesquisa') AS google,
       count(*) FILTER (WHERE source = 'Facebook Leads') AS facebook,
       count(*) FILTER (WHERE source IN ('Google Pesquisa', 'Facebook Leads')) AS ads_total
FROM leads_latest WHERE entered_at IS NOT NULL AND source IN ('Google Pesquisa', 'Facebook Leads') GROUP BY 1"""

PAID_SOURCES_BY_STORE = f"""WITH {LEADS_LATEST_CTE}
SELECT store,
       nullif(count(DISTINCT lead_id) FILTER (WHERE source = 'Facebook Leads'), 0) AS facebook_leads,
       nullif(count(DISTINCT lead_id) FILTER (WHERE source = 'Facebook Postlink'), 0) AS facebook_postlink,
       nullif(count(DISTINCT lead_id) FILTER (WHERE source = 'Google Pesquisa'), 0) AS google_pesquisa
FROM leads_latest WHERE source IN ({_quoted(rules.PAID_SOURCES)}) AND store IS NOT NULL GROUP BY store"""

DAILY_CATEGORY_GRID = f"""WITH {LEADS_LATEST_CTE},
cat AS (SELECT lead_id, CAST(entered_at AS DATE) AS day, {_category('utm_content', 'message', 'source')} AS category
        FROM leads_latest WHERE entered_at IS NOT NULL),
days AS (SELECT DISTINCT day FROM cat), cats AS (SELECT DISTINCT category FROM cat)
SELECT d.day, c.category, (SELECT count(DISTINCT lead_id) FROM cat x WHERE x.day = d.day AND x.category = c.category) AS leads
FROM days d CROSS JOIN cats c"""

DASHBOARD_HEADER_COUNTS = f"""WITH {LEADS_LATEST_CTE}, {APPOINTMENTS_FLAT_CTE}, {SALES_FLAT_CTE}
SELECT 'leads' AS report, count(*) AS rows, count(DISTINCT store) AS stores, count(DISTINCT CAST(entered_at AS DATE)) AS days,
       count(*) / nullif(count(DISTINCT CAST(entered_at AS DATE)), 0) AS rows_per_day FROM leads_latest
UNION ALL
SELECT 'appointments', count(*), count(DISTINCT store), count(DISTINCT CAST(starts_at AS DATE)),
       count(*) / nullif(count(DISTINCT CAST(starts_at AS DATE)), 0) FROM appts_flat
UNION ALL
SELECT 'sales', count(*), count(DISTINCT store), count(DISTINCT CAST(signed_at AS DATE)),
       count(*) / nullif(count(DISTINCT CAST(signed_at AS DATE)), 0) FROM sales_flat"""

SALES_NET_BY_DAY = f"""WITH {SALES_FLAT_CTE}
SELECT CAST(signed_at AS DATE) AS day, CAST(sum(net_value) AS DECIMAL(18, 2)) AS net_value FROM valid_sales GROUP BY 1"""

SALES_NET_BY_DAY_STORE = f"""WITH {SALES_FLAT_CTE},
v AS (SELECT CAST(signed_at AS DATE) AS day, store, net_value FROM valid_sales WHERE signed_at IS NOT NULL),
days AS (SELECT DISTINCT day FROM v), stores AS (SELECT DISTINCT store FROM v)
SELECT d.day, s.store, CAST(coalesce((SELECT sum(net_value) FROM v WHERE v.day = d.day AND v.store IS NOT DISTINCT FROM s.store), 0) AS DECIMAL(18, 2)) AS net_value
FROM days d CROSS JOIN stores s"""

SALES_BY_STORE_RANKED = f"""WITH {SALES_FLAT_CTE}
SELECT store, CAST(sum(net_value) AS DECIMAL(18, 2)) AS net_value, count(*) AS sales,
       CAST(row_number() OVER (ORDER BY sum(net_value) DESC, store ASC NULLS LAST) AS INTEGER) AS rank
FROM valid_sales GROUP BY store"""

SALES_KPIS = f"""WITH {SALES_FLAT_CTE}
SELECT CAST(coalesce(sum(net_value), 0) AS DECIMAL(18, 2)) AS total, count(*) AS sales,
       CAST(sum(net_value) AS DOUBLE) / nullif(count(*), 0) AS mean_ticket FROM valid_sales"""

CONSULTANT_SALES_STATS = f"""WITH {SALES_FLAT_CTE},
per AS (
    SELECT consultant, sum(net_value) AS total, count(DISTINCT quote_id) AS quotes,
           CAST(sum(net_value) * 100 AS HUGEINT) AS cents, count(*) AS n
    FROM valid_sales GROUP BY consultant
),
split AS (SELECT *, cents // n AS q, cents % n AS r FROM per)
SELECT consultant, CAST(total AS DECIMAL(18, 2)) AS total, quotes,
       CAST(CAST(CASE WHEN 2 * r > n THEN q + 1 WHEN 2 * r = n THEN q + (q % 2) ELSE q END AS DECIMAL(20, 0)) * 0.01
            AS DECIMAL(18, 2)) AS mean_value
FROM split"""

TOP_OCCUPATIONS = f"""WITH {SALES_FLAT_CTE}
SELECT CAST(row_number() OVER (ORDER BY sum(net_value) DESC, occupation) AS INTEGER) AS rank, occupation,
       CAST(sum(net_value) AS DECIMAL(18, 2)) AS net_value
FROM valid_sales WHERE occupation IS NOT NULL GROUP BY occupation ORDER BY rank LIMIT 10"""

TOP_CONSULTANTS = f"""WITH {SALES_FLAT_CTE}
SELECT CAST(row_number() OVER (ORDER BY sum(net_value) DESC, consultant) AS INTEGER) AS rank, consultant,
       CAST(sum(net_value) AS DECIMAL(18, 2)) AS net_value
FROM valid_sales WHERE consultant IS NOT NULL GROUP BY consultant ORDER BY rank LIMIT 10"""

TOP_PROCEDURES = f"""WITH {SALES_FLAT_CTE}
SELECT CAST(row_number() OVER (ORDER BY sum(net_value) DESC, first_item) AS INTEGER) AS rank, first_item AS procedure,
       CAST(sum(net_value) AS DECIMAL(18, 2)) AS net_value
FROM valid_sales WHERE first_item IS NOT NULL GROUP BY first_item ORDER BY rank LIMIT 10"""

CUSTOMER_SALES_TOTALS = f"""WITH {SALES_FLAT_CTE}
SELECT quote_id, taxvat, net_value,
       CASE WHEN taxvat IS NOT NULL THEN CAST(sum(net_value) OVER (PARTITION BY taxvat) AS DECIMAL(18, 2)) END AS customer_total,
       CASE WHEN taxvat IS NOT NULL THEN count(quote_id) OVER (PARTITION BY taxvat) END AS customer_quotes
FROM valid_sales"""

EVALUATIONS_BY_DAY_STORE = f"""WITH {APPOINTMENTS_FLAT_CTE}
SELECT 'booked' AS cohort, CAST(starts_at AS DATE) AS day, store, count(DISTINCT appointment_id) AS appointments
FROM appts_flat WHERE status IN ('Atendido', 'Falta') AND procedure IN ({_quoted(rules.EVAL_2)}) GROUP BY 2, 3
UNION ALL
SELECT 'attended', CAST(starts_at AS DATE), store, count(DISTINCT appointment_id)
FROM appts_flat WHERE status = 'Atendido' AND procedure IN ({_quoted(rules.EVAL_2)}) GROUP BY 2, 3"""

BOOKINGS_BY_FIRST_AGENT = f"""WITH {APPOINTMENTS_FLAT_CTE}
SELECT {_normalize('first_agent')} AS agent, CAST(first_booked_at AS DATE) AS booked_on,
       count(DISTINCT appointment_id) AS bookings
FROM appts_flat
WHERE status IN ('Agendado', 'Atendido', 'Confirmado', 'Aguardando', 'Falta') AND procedure IN ({_quoted(rules.EVAL_2)})
GROUP BY 1, 2"""

OPEN_OR_MISSED_APPOINTMENTS = f"""WITH {APPOINTMENTS_FLAT_CTE}
SELECT appointment_id, status, procedure, store FROM appts_flat
WHERE procedure IN ({_quoted(rules.EVAL_5)})
  AND (regexp_matches(lower(status), '(^|^e|[^e]|[^r]e)agendado') OR contains(lower(status), 'falta')
       OR contains(lower(status), 'cancelado'))"""

LEAD_EXACT_PHONE_MATCH = f"""WITH {_FUNNEL_CTES},
eval5 AS (
    SELECT *, list_filter(list_transform(phones, lambda p: {_clean_phone('p')}), lambda p: p <> '') AS clean_phones
    FROM appts_flat WHERE procedure IN ({_quoted(rules.EVAL_5)})
),
m AS (
    SELECT l.lead_id, a.seq, a.appointment_id, a.status FROM lead_keys l JOIN eval5 a
      ON (l.ek = a.email) OR (l.cp <> '' AND list_contains(a.clean_phones, l.cp))
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY seq) AS rn FROM m) WHERE rn = 1)
SELECT l.lead_id, b.appointment_id, b.status AS appointment_status,
       CASE WHEN b.lead_id IS NOT NULL THEN coalesce(contains(lower(b.status), 'atendido'), false) END AS is_attended,
       CASE WHEN b.lead_id IS NOT NULL THEN coalesce(contains(lower(b.status), 'agendado'), false) END AS is_scheduled,
       CASE WHEN b.lead_id IS NOT NULL THEN coalesce(contains(lower(b.status), 'falta') OR contains(lower(b.status), 'cancelado'), false) END AS is_missed
FROM leads_latest l LEFT JOIN best b USING (lead_id)"""

LEAD_OTHER_STATUS_MATCH = f"""WITH {_FUNNEL_CTES},
best_other AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY seq) AS rn
                   FROM appt_match WHERE tier = 1) WHERE rn = 1
)
SELECT l.lead_id, b.appointment_id, b.starts_at AS appointment_date, b.procedure AS appointment_procedure,
       b.status AS appointment_status, b.store AS appointment_store
FROM leads_latest l LEFT JOIN best_other b USING (lead_id)
WHERE l.lead_id NOT IN (SELECT lead_id FROM best_attended)"""

FUNNEL_HISTORY_SUMMARY = f"""WITH {_FUNNEL_CTES}
SELECT count(*) AS leads, count(*) FILTER (WHERE match_tier = 0) AS attended,
       count(*) FILTER (WHERE appointment_status IN ({_quoted(rules.HISTORY_OTHER_STATUSES)})) AS other_status,
       count(*) FILTER (WHERE appointment_status = '{rules.NOT_IN_AGENDA}') AS not_found,
       count(*) FILTER (WHERE purchased) AS buyers,
       CAST(coalesce(sum(customer_total) FILTER (WHERE purchased), 0) AS DECIMAL(18, 2)) AS revenue,
       round(100.0 * count(*) FILTER (WHERE purchased) / nullif(count(*), 0), 2) AS conversion_pct
FROM funnel"""

FUNNEL_FILTER_OPTIONS = f"""WITH {_FUNNEL_CTES}
SELECT DISTINCT 'source' AS field, source AS value FROM funnel WHERE source <> ''
UNION SELECT DISTINCT 'store', store FROM funnel WHERE store <> ''
UNION SELECT DISTINCT 'category', category FROM funnel WHERE category <> ''"""

FUNNEL_TOP_VALUES = f"""WITH {_FUNNEL_CTES},
ranked AS (
    SELECT 'source' AS dimension, source AS value, count(*) AS occurrences FROM funnel
    WHERE source IS NOT NULL GROUP BY source
    UNION ALL
    SELECT 'category', category, count(*) FROM funnel WHERE category IS NOT NULL GROUP BY category
),
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY occurrences DESC, value) AS rn
                   FROM ranked) WHERE rn = 1
)
SELECT d.dimension, b.value, b.occurrences
FROM (VALUES ('source'), ('category')) d(dimension) LEFT JOIN best b USING (dimension)"""

FUNNEL_CROSSTAB = f"""WITH {_FUNNEL_CTES},
f AS (SELECT coalesce(category, '') AS category, coalesce(source, '') AS source, coalesce(store, '') AS store,
             coalesce(appointment_status, '') AS appointment_status FROM funnel),
pairs AS (
    SELECT 'category' AS rows_by, category AS row_value, 'store' AS cols_by, store AS col_value FROM f
    UNION ALL SELECT 'category', category, 'appointment_status', appointment_status FROM f
    UNION ALL SELECT 'source', source, 'store', store FROM f
    UNION ALL SELECT 'source', source, 'appointment_status', appointment_status FROM f
),
r AS (SELECT DISTINCT rows_by, cols_by, row_value FROM pairs),
c AS (SELECT DISTINCT rows_by, cols_by, col_value FROM pairs),
n AS (SELECT rows_by, row_value, cols_by, col_value, count(*) AS leads FROM pairs GROUP BY ALL)
SELECT r.rows_by, r.row_value, r.cols_by, c.col_value, coalesce(n.leads, 0) AS leads
FROM r JOIN c USING (rows_by, cols_by)
LEFT JOIN n ON n.rows_by = r.rows_by AND n.cols_by = r.cols_by AND n.row_value = r.row_value AND n.col_value = c.col_value"""


# ------------------------------------------------------- staff and sheets

ROSTER_CLEAN_CTE = f"""
roster_clean AS (
    SELECT sheet, {_normalize('person')} AS person, trim(store) AS store,
           CASE WHEN lower(trim(shift)) = 'manhã' THEN 'Manhã' ELSE 'Tarde' END AS shift, size
    FROM roster WHERE lower(trim(shift)) IN ('manhã', 'tarde')
)"""

AGENT_LEADS_FLAT_CTE = f"""
al_typed AS (
    SELECT {_normalize('name')} AS agent, shift_number, report_start, report_end,
           coalesce(messages_count, 0) AS messages_count, coalesce(unique_messages_count, 0) AS unique_messages_count,
           success_rate, messages_count_by_status AS entries, loaded_at
    FROM agent_leads
),
al_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY agent, shift_number, report_start, report_end ORDER BY loaded_at DESC) AS rn
    FROM al_typed
),
al_coded AS (
    SELECT *, list_transform(entries, lambda e, i: {{'code': e['code'], 'pos': i,
               'n': CASE WHEN regexp_full_match(coalesce(e['label'], ''), '[0-9]+') THEN CAST(e['label'] AS BIGINT) ELSE 0 END}}) AS coded
    FROM al_ranked WHERE rn = 1
),
agent_leads_flat AS (
    SELECT agent, shift_number, report_start, report_end, messages_count, unique_messages_count, success_rate,
           coalesce((SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'agd' ORDER BY pos DESC LIMIT 1), 0)
         + coalesce((SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'jag' ORDER BY pos DESC LIMIT 1), 0)
           AS bookings_by_lead
    FROM al_coded
)"""

ROSTER_CLEAN = f"WITH {ROSTER_CLEAN_CTE} SELECT * FROM roster_clean"

STORES_CLEAN = "SELECT trim(store) AS store, size FROM stores"

CONSULTANT_STORE_MAPPING = f"""WITH {ROSTER_CLEAN_CTE}
SELECT person AS consultant, store, shift, 'P' AS size FROM (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY CASE WHEN shift = 'Tarde' THEN 0 ELSE 1 END, store) AS rn
    FROM roster_clean WHERE sheet = '{rules.CONSULTANT_SHEET}'
) WHERE rn = 1"""

AGENT_BOOKINGS_FLAT = f"""WITH typed AS (
    SELECT {_normalize('name')} AS agent, shift_number, report_start, report_end,
           coalesce(appointments_count, 0) AS appointments_count, count_by_procedure_group AS entries, loaded_at
    FROM agent_bookings
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY agent, shift_number, report_start, report_end ORDER BY loaded_at DESC) AS rn
    FROM typed
), coded AS (
    SELECT *, list_transform(entries, lambda e, i: {{'code': e['code'], 'pos': i,
               'n': CASE WHEN regexp_full_match(coalesce(e['label'], ''), '[0-9]+') THEN CAST(e['label'] AS BIGINT) ELSE 0 END}}) AS coded
    FROM ranked WHERE rn = 1
)
SELECT agent, shift_number, report_start, report_end, appointments_count,
       (SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'aesthetic' ORDER BY pos DESC LIMIT 1) AS aesthetic,
       (SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'hair_removal' ORDER BY pos DESC LIMIT 1) AS hair_removal,
       (SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'invasive' ORDER BY pos DESC LIMIT 1) AS invasive,
       (SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'surgery' ORDER BY pos DESC LIMIT 1) AS surgery,
       (SELECT n FROM (SELECT unnest(coded, recursive := true)) WHERE code = 'tattoo' ORDER BY pos DESC LIMIT 1) AS tattoo
FROM coded"""

FOLLOWUP_FLAT_CTE = f"""
fu_typed AS (
    SELECT report, {_normalize('name')} AS consultant, report_start, report_end, coalesce(count, 0) AS count,
           coalesce(customer_ids, CAST([] AS BIGINT[])) AS customer_ids, loaded_at
    FROM followup_activity
),
followup_flat AS (
    SELECT report, consultant, report_start, report_end, count, customer_ids, len(customer_ids) AS n_customers FROM (
        SELECT *, row_number() OVER (PARTITION BY report, consultant, report_start, report_end ORDER BY loaded_at DESC) AS rn
        FROM fu_typed) WHERE rn = 1
)"""

FOLLOWUP_FLAT = f"WITH {FOLLOWUP_FLAT_CTE} SELECT * FROM followup_flat"

PAYMENTS_FLAT = f"""SELECT bill['quote']['id'] AS quote_id,
       CAST(round_even(CAST(amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS amount,
       CAST(round_even(CAST(paid_amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS paid_amount,
       is_paid, {_parse('due_at')} AS due_at, payment_method['name'] AS method,
       bill['quote']['status_label'] AS quote_status, bill['quote']['store']['name'] AS store,
       bill['quote']['created_by']['name'] AS consultant, bill['quote']['cancelled_by']['name'] AS cancelled_by,
       CASE WHEN len(bill['items']) > 0 THEN array_to_string(list_transform(bill['items'], lambda i: i['description']), '; ') END AS item_names,
       nullif(array_to_string(list_filter(list_transform(bill['items'], lambda i: i['procedure']['group_label']), lambda g: g IS NOT NULL), '; '), '') AS item_groups,
       bill['customer']['name'] AS customer_name,
       coalesce(nullif(array_to_string(list_filter([bill['customer']['address']['street'], bill['customer']['address']['number'],
           bill['customer']['address']['additional'], bill['customer']['address']['neighborhood'], bill['customer']['address']['city'],
           bill['customer']['address']['state']['name'], bill['customer']['address']['postcode']], lambda p: p <> ''), ', '), ''),
           nullif(bill['customer']['address_line'], '')) AS address
FROM payments"""

_DAY = "DATE '2024-07-01'"
_PERIOD = "DATE '2024-07-01' AND DATE '2024-07-31'"

AGENT_SCORECARD = f"""WITH {AGENT_LEADS_FLAT_CTE}, {ROSTER_CLEAN_CTE}, {APPOINTMENTS_FLAT_CTE},
booked AS (
    SELECT {_normalize('first_agent')} AS agent, count(DISTINCT appointment_id) AS n FROM appts_flat
    WHERE status IN ('Agendado', 'Atendido', 'Confirmado', 'Aguardando', 'Falta') AND procedure IN ({_quoted(rules.EVAL_2)})
      AND CAST(first_booked_at AS DATE) = {_DAY}
    GROUP BY 1
),
day_rows AS (
    SELECT r.shift AS section, a.agent, a.shift_number, r.store, r.size, a.messages_count AS leads_pulled,
           a.unique_messages_count AS unique_leads, a.bookings_by_lead, a.success_rate AS conversion,
           coalesce(b.n, 0) AS bookings_in_agenda
    FROM agent_leads_flat a
    JOIN roster_clean r ON r.sheet = '{rules.AGENT_SHEET}' AND r.person = a.agent
    LEFT JOIN booked b ON b.agent = a.agent
    WHERE a.report_start = {_DAY} AND a.report_end = {_DAY}
),
both_sections AS (
    SELECT * FROM day_rows
    UNION ALL SELECT 'Geral', agent, shift_number, store, size, leads_pulled, unique_leads, bookings_by_lead, conversion,
                     bookings_in_agenda FROM day_rows
)
SELECT * FROM both_sections
UNION ALL
SELECT s.section, 'Total', coalesce(sum(b.shift_number), 0), '', '', coalesce(sum(b.leads_pulled), 0),
       coalesce(sum(b.unique_leads), 0), coalesce(sum(b.bookings_by_lead), 0), '', coalesce(sum(b.bookings_in_agenda), 0)
FROM (VALUES ('Manhã'), ('Tarde'), ('Geral')) s(section) LEFT JOIN both_sections b ON b.section = s.section
GROUP BY s.section"""

STORE_SCORECARD = f"""WITH {AGENT_LEADS_FLAT_CTE}, {ROSTER_CLEAN_CTE}, {APPOINTMENTS_FLAT_CTE},
booked AS (
    SELECT {_normalize('first_agent')} AS agent, count(DISTINCT appointment_id) AS n FROM appts_flat
    WHERE status IN ('Agendado', 'Atendido', 'Confirmado', 'Aguardando', 'Falta') AND procedure IN ({_quoted(rules.EVAL_2)})
      AND CAST(first_booked_at AS DATE) = {_DAY}
    GROUP BY 1
),
day_rows AS (
    SELECT r.store, r.size, a.agent, a.messages_count AS leads_pulled, a.bookings_by_lead, coalesce(b.n, 0) AS bookings_in_agenda
    FROM agent_leads_flat a
    JOIN roster_clean r ON r.sheet = '{rules.AGENT_SHEET}' AND r.person = a.agent
    LEFT JOIN booked b ON b.agent = a.agent
    WHERE a.report_start = {_DAY} AND a.report_end = {_DAY}
),
month_rows AS (
    SELECT r.store, sum(a.messages_count) AS month_leads, sum(a.bookings_by_lead) AS month_bookings
    FROM agent_leads_flat a JOIN roster_clean r ON r.sheet = '{rules.AGENT_SHEET}' AND r.person = a.agent
    WHERE a.report_start = a.report_end AND a.report_start BETWEEN date_trunc('month', {_DAY}) AND {_DAY}
    GROUP BY r.store
),
per_store AS (
    SELECT store, count(*) AS agents, sum(leads_pulled) AS leads_pulled,
           sum(bookings_by_lead) AS bookings_by_lead, sum(bookings_in_agenda) AS bookings_in_agenda
    FROM day_rows GROUP BY store
),
busiest AS (
    SELECT store, size FROM (
        SELECT store, size, row_number() OVER (PARTITION BY store ORDER BY leads_pulled DESC, agent) AS rn FROM day_rows
    ) WHERE rn = 1
)
SELECT p.store, b.size, p.agents, p.leads_pulled, p.bookings_by_lead, p.bookings_in_agenda,
       CAST(trunc(coalesce(m.month_leads, 0) / 1) AS BIGINT) AS month_leads_avg,
       CAST(trunc(coalesce(m.month_bookings, 0) / 1) AS BIGINT) AS month_bookings_avg
FROM per_store p JOIN busiest b USING (store) LEFT JOIN month_rows m USING (store)"""

FOLLOWUP_SCORECARD = f"""WITH {FOLLOWUP_FLAT_CTE}, {ROSTER_CLEAN_CTE}, {SALES_FLAT_CTE},
per_consultant AS (
    SELECT consultant, coalesce(sum(count) FILTER (WHERE report = 'entries'), 0) AS new_followups,
           coalesce(sum(count) FILTER (WHERE report = 'comments'), 0) AS comments
    FROM followup_flat WHERE report_start >= DATE '2024-07-01' AND report_end <= DATE '2024-07-31'
    GROUP BY consultant HAVING count(*) FILTER (WHERE report = 'entries') > 0
),
revenue AS (
    SELECT {_normalize('consultant')} AS consultant, sum(net_value) AS net_value, count(DISTINCT quote_id) AS orders
    FROM sales_flat WHERE status_label = 'Finalizado' AND CAST(signed_at AS DATE) BETWEEN {_PERIOD}
    GROUP BY 1
),
day_rows AS (
    SELECT r.shift AS section, p.consultant, r.store, p.new_followups, p.comments,
           CAST(coalesce(v.net_value, 0) AS DECIMAL(18, 2)) AS net_value, coalesce(v.orders, 0) AS orders
    FROM per_consultant p
    JOIN (
        SELECT person, shift, min(store) AS store FROM roster_clean WHERE sheet = '{rules.CONSULTANT_SHEET}' GROUP BY person, shift
    ) r ON r.person = p.consultant
    LEFT JOIN revenue v ON v.consultant = p.consultant
),
both_sections AS (
    SELECT * FROM day_rows
    UNION ALL SELECT 'Geral', consultant, store, new_followups, comments, net_value, orders FROM day_rows
)
SELECT * FROM both_sections
UNION ALL
SELECT s.section, 'Total', '', coalesce(sum(b.new_followups), 0), coalesce(sum(b.comments), 0),
       CAST(coalesce(sum(b.net_value), 0) AS DECIMAL(18, 2)), coalesce(sum(b.orders), 0)
FROM (VALUES ('Manhã'), ('Tarde'), ('Geral')) s(section) LEFT JOIN both_sections b ON b.section = s.section
GROUP BY s.section"""

CONSULTANT_REVENUE = f"""WITH {SALES_FLAT_CTE}
SELECT consultant, CAST(sum(net_value) AS DECIMAL(18, 2)) AS net_value, count(DISTINCT quote_id) AS orders
FROM sales_flat WHERE status_label = 'Finalizado' AND CAST(signed_at AS DATE) BETWEEN {_PERIOD}
GROUP BY consultant"""

ATTENDANCE_YESTERDAY_TODAY = f"""WITH {APPOINTMENTS_FLAT_CTE}
SELECT store, count(DISTINCT appointment_id) FILTER (WHERE CAST(starts_at AS DATE) = {_DAY} - 1) AS yesterday,
       count(DISTINCT appointment_id) FILTER (WHERE CAST(starts_at AS DATE) = {_DAY}) AS today
FROM appts_flat
WHERE status = 'Atendido' AND procedure IN ({_quoted(rules.EVAL_2)})
  AND CAST(starts_at AS DATE) BETWEEN {_DAY} - 1 AND {_DAY}
GROUP BY store"""

AGENDA_NEXT_DAYS = f"""WITH {APPOINTMENTS_FLAT_CTE},
up AS (
    SELECT * FROM appts_flat WHERE status IN ('Agendado', 'Confirmado') AND procedure IN ({_quoted(rules.EVAL_2)})
      AND CAST(starts_at AS DATE) BETWEEN {_DAY} AND {_DAY} + 3
),
stores AS (SELECT DISTINCT store FROM up),
days AS (SELECT CAST({_DAY} + CAST(i AS INTEGER) AS DATE) AS day FROM range(4) t(i)),
statuses AS (SELECT * FROM (VALUES ('Agendado'), ('Confirmado')) v(status))
SELECT s.store, d.day, t.status,
       (SELECT count(DISTINCT appointment_id) FROM up WHERE up.store IS NOT DISTINCT FROM s.store
          AND CAST(up.starts_at AS DATE) = d.day AND up.status = t.status) AS appointments
FROM stores s, days d, statuses t"""

RECENT_LEADS = f"""WITH {LEADS_LATEST_CTE}
SELECT lead_id, store, source, status, entered_at FROM leads_latest
WHERE entered_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY"""

LEAD_COUNTS_BY_SOURCE_STATUS = f"""WITH {LEADS_LATEST_CTE}
SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS leads FROM leads_latest
UNION ALL SELECT 'source', source, count(*) FROM leads_latest GROUP BY source
UNION ALL SELECT 'status', status, count(*) FROM leads_latest GROUP BY status"""

FUNNEL_HISTORY_PAGE = f"""WITH {_FUNNEL_CTES}
SELECT lead_id, store, source, category, appointment_status, purchased, customer_total,
       (SELECT count(*) FROM funnel) AS total_rows, CAST(ceil((SELECT count(*) FROM funnel) / 100) AS BIGINT) AS pages
FROM funnel ORDER BY lead_id DESC LIMIT 100"""

LEADS_CSV_EXPORT = f"""WITH {LEADS_LATEST_CTE}
SELECT lead_id, name, email, phone, store, source, status, entered_at,
       {_category('utm_content', 'message', 'source')} AS category FROM leads_latest"""

FUNNEL_SNAPSHOT_EXPORT = f"""WITH {_FUNNEL_CTES}
SELECT lead_id, category, appointment_status, purchased, customer_total, DATE '2024-12-31' AS snapshot_date FROM funnel"""

LEADS_INCREMENTAL_INGEST = f"""WITH {LEADS_LATEST_CTE}
SELECT lead_id, status, store, source, entered_at, loaded_at, seq FROM leads_latest"""

LEADS_PER_DAY_STREAM = f"""WITH {LEADS_LATEST_CTE}
SELECT CAST(entered_at AS DATE) AS day, source, count(*) AS leads FROM leads_latest
WHERE entered_at IS NOT NULL GROUP BY 1, 2"""

FUNNEL_INCREMENTAL_REFRESH = f"""WITH {_FUNNEL_CTES}
SELECT lead_id, category, match_tier, appointment_id, appointment_status, quote_id, purchased, customer_total,
       days_to_purchase FROM funnel"""

LEAD_RECORD_VALIDATION = f"""SELECT seq, any_value(lead_id) AS lead_id, count(*) AS copies,
       list_sort(list_filter([
           CASE WHEN coalesce(regexp_full_match(any_value(name), '\\s*'), true) THEN 'missing_name' END,
           CASE WHEN any_value(email) IS NOT NULL AND NOT regexp_full_match(any_value(email), '[^@\\s]+@[^@\\s.][^@\\s]*\\.[^@\\s]*[^@\\s.]') THEN 'bad_email' END,
           CASE WHEN length(any_value(telephone)) > 20 THEN 'phone_too_long' END,
           CASE WHEN {_parse('any_value(created_at)')} IS NULL THEN 'bad_created_at' END
       ], lambda r: r IS NOT NULL)) AS reasons
FROM leads GROUP BY seq"""

_TOO_LONG = ",\n           ".join(
    f"CASE WHEN length({column}) > {most} THEN 'too_long:{name}' END"
    for most, names in ((50, "store appointment_store sale_store"), (20, "clean_phone"),
                        (100, "email source category appointment_procedure appointment_status utm_source utm_medium utm_term utm_content utm_campaign"))
    for name in names.split()
    for column in (f"l.{name}" if name.startswith("utm_") else f"f.{name}",)
)
FUNNEL_RECORD_VALIDATION = f"""WITH {_FUNNEL_CTES},
phones AS (SELECT quote_id, max(len(list_filter(phones, lambda p: length(p) > 20))) AS long_phones FROM sales_flat GROUP BY quote_id),
checked AS (
    SELECT f.lead_id, list_sort(list_filter([
           CASE WHEN f.email IS NOT NULL AND NOT regexp_full_match(f.email, '[^@\\s]+@[^@\\s.][^@\\s]*\\.[^@\\s]*[^@\\s.]') THEN 'bad_email' END,
           CASE WHEN p.long_phones > 0 THEN 'too_long:phones' END,
           {_TOO_LONG}
    ], lambda r: r IS NOT NULL)) AS reasons
    FROM funnel f LEFT JOIN leads_latest l ON l.lead_id = f.lead_id LEFT JOIN phones p ON p.quote_id = f.quote_id
)
SELECT lead_id, reasons, len(reasons) = 0 AS valid FROM checked"""

LEAD_PURCHASES_SINCE = f"""WITH {_FUNNEL_CTES}
SELECT l.lead_id, l.entered_at, max(s.quote_id) IS NOT NULL AS bought
FROM leads_latest l JOIN lead_keys k USING (lead_id)
LEFT JOIN sale_phone s ON k.cp <> '' AND s.p = k.cp AND s.signed_at >= l.entered_at
WHERE l.entered_at >= TIMESTAMP '2024-10-01 00:00:00' GROUP BY l.lead_id, l.entered_at"""

SALES_TOTALS = f"""WITH {SALES_FLAT_CTE}
SELECT CAST(signed_at AS DATE) AS day, store, consultant, count(*) AS sales, CAST(sum(net_value) AS DECIMAL(18, 2)) AS net_value
FROM valid_sales GROUP BY 1, 2, 3"""


def _brl(column: str) -> str:
    return f"'R$ ' || translate(format('{{:,.2f}}', CAST({column} AS DOUBLE)), ',.', '.,')"


SELLER_MONTH_REPORT = f"""WITH {SALES_FLAT_CTE},
month AS (SELECT * FROM valid_sales WHERE CAST(signed_at AS DATE) BETWEEN {_PERIOD} AND consultant IS NOT NULL)
SELECT consultant, count(*) AS sales, CAST(sum(net_value) AS DECIMAL(18, 2)) AS net_value, {_brl('sum(net_value)')} AS value,
       format('{{}} ({{:.1f}}%)', count(*), count(*) * 100.0::DOUBLE / (SELECT count(*) FROM month)) AS share,
       DATE '2024-07-01' AS report_start, DATE '2024-07-31' AS report_end, TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM month GROUP BY consultant"""

FUNNEL_SHEET = f"""WITH {_FUNNEL_CTES}
SELECT lead_id AS "ID do lead", coalesce(nullif(clean_phone, ''), 'Cliente sem telefone') AS "Telefone", email AS "Email", store AS "Unidade",
       source AS "Fonte", category AS "Categoria", strftime(entered_at, '%d-%m-%Y') AS "Dia da entrada", appointment_status AS "Status da agenda",
       strftime(appointment_date, '%d-%m-%Y') AS "Dia do agendamento", CASE WHEN purchased THEN 'Sim' ELSE 'Não' END AS "Comprou",
       coalesce(strftime(sale_date, '%d-%m-%Y'), 'Não comprou') AS "Dia da compra", coalesce({_brl('first_quote')}, 'Não comprou') AS "Primeiro orçamento",
       {_brl('customer_total')} AS "Total do cliente"
FROM funnel"""

RECEIVABLES_AGING = f"""WITH parts AS (
    SELECT *, coalesce(paid_amount, CASE WHEN is_paid THEN amount ELSE 0 END) AS received,
           amount - coalesce(paid_amount, CASE WHEN is_paid THEN amount ELSE 0 END) AS open,
           date_diff('day', CAST(due_at AS DATE), DATE '2024-12-31') AS age
    FROM ({PAYMENTS_FLAT}) WHERE quote_status IS DISTINCT FROM 'Cancelado'
)
SELECT store, method, count(*) AS payments, sum(amount) AS due, sum(received) AS received,
       coalesce(sum(open) FILTER (WHERE age <= 0), 0) AS not_due, coalesce(sum(open) FILTER (WHERE age BETWEEN 1 AND 30), 0) AS overdue_30,
       coalesce(sum(open) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS overdue_60, coalesce(sum(open) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS overdue_90,
       coalesce(sum(open) FILTER (WHERE age > 90), 0) AS overdue_more, coalesce(sum(open) FILTER (WHERE age IS NULL), 0) AS undated
FROM parts GROUP BY store, method"""
