"""Small input tables consisting mostly of edge cases. All data, including the corrupted text, is synthetic."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa

from itinera.layouts import LEG, PAYMENT, TICKET, TRIP
from tests.rows import (
    BRASILIA,
    LISBON,
    NULL_PLACE,
    SAO_PAULO,
    UNKNOWN,
    make_extract_table,
    make_leg,
    make_payment,
    make_ticket,
    make_trip,
    write_tables,
)

TRIPS = [
    make_trip(
        "0001",
        urgente="SIM",
        justificativa_urgencia="Reunião URGENTE, às 14h30!",
        valor_diarias="20,00",
    ),
    make_trip(
        "1",
        urgente="SIM",
        situacao="nao realizada",
        justificativa_urgencia="a<b>c</b> d <x\ny> Straße nº 5",
    ),
    make_trip("1", urgente="NÃO", data_fim="31/02/2022"),
    make_trip(
        "000",
        urgente="SIM",
        justificativa_urgencia="ver https://x.example/a @joao &amp; missão",
        cpf="***.1-**",
    ),
    make_trip(
        "0R-7",
        urgente="Sim",
        nome="Ângelo",
        cargo="NA",
        funcao="-1",
        valor_diarias="1.234,56",
        valor_devolucao="0",
    ),
    make_trip(
        "2022999999000041007244",
        urgente="SIM",
        justificativa_urgencia="2022",
        orgao_solicitante="x",
        funcao="Chefe",
    ),
    make_trip(
        "8",
        urgente="SIM",
        justificativa_urgencia="n/a",
        orgao_solicitante=None,
        cargo="Técnico",
    ),
    make_trip(
        "9",
        urgente="SIM",
        justificativa_urgencia="NAN de",
        orgao_solicitante="012",
        nome_orgao_solicitante="órgão",
    ),
    make_trip(
        "10",
        orgao_solicitante="-1",
        nome_orgao_solicitante="",
        orgao_superior="-1",
        data_inicio="29/2/2024",
    ),
    make_trip(
        "11",
        orgao_superior="7",
        nome_orgao_superior="Sem informação",
        data_inicio="1/8/2022",
        motivo="é" * 1000,
    ),
    make_trip(
        "12", motivo="é" * 1001, nome="Só aqui", nome_orgao_superior="Outro nome"
    ),
    make_trip(
        "13",
        situacao="Em análise",
        pcdp="null",
        urgente="SIM",
        justificativa_urgencia="prazo_curto reuniões",
    ),
    make_trip(None, nome=None, data_inicio="01/03/22", data_fim="01/03/2022\n"),
    make_trip("14 ", orgao_solicitante="-3", data_inicio="01/01/0000"),
]
TICKETS = [
    *[make_ticket("01", (BRASILIA, SAO_PAULO, SAO_PAULO, BRASILIA))] * 2,
    make_ticket(
        "1",
        (SAO_PAULO, LISBON),
        valor_passagem="-0,01",
        taxa_servico="-2",
        hora_emissao="0:5",
    ),
    make_ticket(
        "0",
        (SAO_PAULO, SAO_PAULO, LISBON, SAO_PAULO),
        valor_passagem="-0.02",
        hora_emissao="12:00",
    ),
    make_ticket(
        "0R-7",
        (NULL_PLACE, ("Lisboa", "NA", "Portugal"), NULL_PLACE, ("Lisboa", "", None)),
        meio_transporte=None,
    ),
    make_ticket(
        "8",
        (UNKNOWN, ("Sem informação", None, "Brasil")),
        data_emissao="nan",
        hora_emissao="25:00",
    ),
    make_ticket(
        "9", valor_passagem="999999999999,99", meio_transporte="veiculo PRÓPRIO"
    ),
    make_ticket(
        "10", (BRASILIA, ("são paulo", "Sem Informação", "Brasil")), taxa_servico="-1,5"
    ),
    make_ticket("9", hora_emissao="24:00"),
    make_ticket(
        "9", valor_passagem="1,234", taxa_servico=None, meio_transporte="Aéreo "
    ),
    make_ticket("12", (("Porto", None, "Portugal"), LISBON)),
    make_ticket("404"),
    make_ticket("NULL"),
]
LEGS = [
    *[make_leg("1")] * 2,
    make_leg(
        "0",
        (("Natal", "Rio Grande do Norte", "Brasil"), UNKNOWN),
        numero_diarias="",
        missao="sim",
    ),
    make_leg("8", meio_transporte="Inválido", numero_diarias="-0,5", missao=None),
    make_leg("8", (NULL_PLACE, LISBON)),
    make_leg("9", numero_diarias="um", data_destino="2022-03-02"),
    make_leg("13"),
    make_leg("404", (("Faro", None, "Portugal"), LISBON)),
]
PAYMENTS = [
    *[make_payment("001")] * 3,
    make_payment("1", "-5,25", "12", tipo_pagamento="Serviço correlato: seguro"),
    make_payment(
        "0", "7", "13", tipo_pagamento="", codigo_unidade_gestora_pagadora="-3"
    ),
    make_payment(
        "9", "0,10", "12", codigo_orgao_superior=None, tipo_pagamento="restituicao"
    ),
    make_payment(
        "9",
        "3.5",
        "14",
        nome_orgao_pagador="Órgão A",
        codigo_orgao_superior="99",
        nome_orgao_superior=None,
    ),
    make_payment(
        "11",
        "400",
        codigo_unidade_gestora_pagadora="11",
        nome_unidade_gestora_pagadora="Unidade",
    ),
    make_payment("8", "1 000", "1234567890"),
    make_payment("8", tipo_pagamento="Multa"),
    make_payment("12"),
    make_payment("404", "-1"),
    make_payment("", None, None),
]
FEE_REQUESTS = [
    (1, 1, 20, 1),
    (1, 1, 20, 1),
    (3, 1, 150, 2),
    (2, 1, 30, 2),
    (4, 1, None, 3),
    (5, 5, -250, 1),
]
FEE_REQUESTS += [
    (6, None, 10, 1),
    (7, 17, 10, 1),
    (8, 999, 10, 1),
    (9, 13, 2_000_000_000, 1),
    (10, 15, 33, 1),
]
TEXTS = [
    None,
    "",
    "nan",
    "NA",
    " ",
    "a",
    ' aa "bb";\r\ncc\r',
    "Aa  bb\tbb ",
    "aa ação €",
]
TEXTS += ["aa bb bb"] * 3 + [
    "aa cc reuniao",
    "aa cc dd x_1 42",
    "#prazo\\",
    "reunioes curto",
]
TEXTS += ["justificativa_urgencia_viagem"]
STOP_LISTS = [
    ("de", "a"),
    ("Às", "a"),
    (" ", "b"),
    (None, "b"),
    ("Em bora", "b"),
    ("de", "b"),
]
STOP_LISTS += [
    ("missão", "dominio"),
    ("ver", "dominio"),
    ("", "dominio"),
    ("d'água\\", "dominio"),
]


def _vectors() -> pa.Table:
    """Build two dense clusters linked by a chain of points, plus outliers, zero vectors and invalid vectors."""
    rng, axes = np.random.default_rng(3), np.eye(50)
    chain = [
        axes[0] + 0.0625 * step * axes[1]
        for step in (0, 0, 0, 0, 0, 1, 2, 3, 3, 3, 3, 3)
        for _ in range(17)
    ]
    valid = [
        *chain,
        axes[0] - 0.0625 * axes[1],
        *(rng.integers(-9, 9, (12, 50)) / 32),
        0 * axes[0],
        -0.0 * axes[0],
    ]
    invalid = [
        None,
        [],
        [1.0],
        *([value] + [0.0] * 49 for value in (None, np.nan, np.inf, -np.inf)),
    ]
    vectors = [list(vector) for vector in valid] + invalid
    order = rng.permutation(len(vectors))
    columns = {
        "doc_id": 3 * np.arange(len(vectors)) - 30,
        "phrase": [TEXTS[n % len(TEXTS)] for n in order],
        "vector": pa.array([vectors[n] for n in order], pa.list_(pa.float64())),
        "theme": pa.array(
            [40 if n == 210 else (0, None, 2, -1)[n // 7 % 4] for n in order],
            pa.int32(),
        ),
    }
    return pa.table(columns)


def odd_tables() -> dict[str, pa.Table]:
    request_ids, ticket_ids, percentages, days = zip(*FEE_REQUESTS)
    delete_ids = ["00001", "1", None, "NA", "404", "0R-7"]
    header = ";".join(PAYMENT.names)
    return {
        **{
            layout.table: make_extract_table(layout, rows)
            for layout, rows in (
                (TRIP, TRIPS),
                (TICKET, TICKETS),
                (LEG, LEGS),
                (PAYMENT, PAYMENTS),
            )
        },
        "extract_files": pa.table(
            {
                "file_id": [1, 1, 2],
                "file_name": ["a.csv", "a.csv", "b.csv"],
                "layout": ["payment"] * 3,
                "received_at": [datetime(2023, 1, 1)] * 3,
                "content": [f"{header}\n{header}\nshort".encode()] * 2 + [b""],
            }
        ),
        "fee_requests": pa.table(
            {
                "request_id": request_ids,
                "id_passagem": ticket_ids,
                "percentual": pa.array(percentages, pa.int32()),
                "requested_at": [datetime(2023, 1, day) for day in days],
            }
        ),
        "delete_requests": pa.table(
            {
                "request_id": range(6),
                "id_processo": delete_ids,
                "requested_at": [datetime(2023, 1, 1)] * 6,
            }
        ),
        "phrase_corpus": pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS}),
        "phrase_vectors": _vectors(),
        "stop_lists": pa.table(dict(zip(("word", "list_name"), zip(*STOP_LISTS)))),
        "tag_lexicon": pa.table(
            {"token": ["curto", "urgente", "aa", "bb"], "tag": ["JJ", "RB", "vb", ""]}
        ),
        "lemma_lexicon": pa.table(
            {
                "token": ["reunioes", "reuniao", "curto", "curto", "aa", "urgente"],
                "word_class": ["noun", "noun", "adjective", "verb", "verb", "adverb"],
                "lemma": ["reuniao", "reunir", "breve", "curtir", "never", "de"],
            }
        ),
    }


def write_odd_tables(folder: Path) -> None:
    write_tables(folder, odd_tables())
