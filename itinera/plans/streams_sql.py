"""DuckDB reference SQL for the results of the queries in `streams` after all input has been processed."""

from itinera.plans.common_sql import (
    CENTRES,
    CONTENT_WORDS,
    LATEST_FEE_REQUESTS,
    NEAREST_CENTRES,
    PAYMENT_ROWS,
    POINTS,
    TICKETS,
    TRIPS,
)

CURRENT_TRIPS_SQL = f"""
WITH {TRIPS}
SELECT process AS id_processo, row_id, status AS situacao, urgent AS urgente, first_day AS data_inicio,
    last_day AS data_fim, versions
FROM trips JOIN (SELECT process, count(*) AS versions FROM trip_rows WHERE sound GROUP BY process) USING (process)"""

DAILY_TICKET_TOTALS_SQL = f"""
WITH {TRIPS}, {TICKETS}
SELECT issued::DATE AS issue_date, count(*) AS tickets, sum(greatest(fare, 0))::DOUBLE AS total_valor,
    sum(greatest(fee, 0))::DOUBLE AS total_taxa
FROM tickets GROUP BY issue_date"""

AGENCY_SPEND_SQL = f"""
WITH {PAYMENT_ROWS}
SELECT payer AS orgao_pagador_id, kind AS tipo_pagamento, count(*) AS payments,
    count(*) FILTER (paid < 0) AS negative_payments, sum(greatest(paid, 0))::DOUBLE AS total_valor
FROM payment_rows WHERE sound GROUP BY payer, kind"""

URGENT_SPEND_SQL = f"""
WITH {TRIPS}, {PAYMENT_ROWS}
SELECT payer AS orgao_pagador_id, count(*) AS payments, sum(paid)::DOUBLE AS total_valor
FROM payment_rows WHERE sound AND process IN (SELECT process FROM trips WHERE urgent) GROUP BY payer"""

REQUESTED_FEES_SQL = f"""
WITH {TRIPS}, {TICKETS}, {LATEST_FEE_REQUESTS}
SELECT id_passagem, requests, request_id, (fare::DECIMAL(24, 2) * percentual * 0.01)::DOUBLE AS taxa_servico
FROM tickets JOIN winners ON id_passagem = row_id"""

WORD_COUNTS_SQL = f"""
WITH {CONTENT_WORDS}
SELECT word, count(*) AS occurrences, count(DISTINCT row_id) AS texts FROM content_words GROUP BY word"""

THEME_TOTALS_SQL = f"""
WITH {POINTS}, {CENTRES}, {NEAREST_CENTRES}
SELECT theme, count(*) AS points, avg(distance) AS mean_distance, count(*) FILTER (given = theme) AS agreeing
FROM nearest GROUP BY theme"""
