"""Generate a small banking dataset of edge cases that still conform to the table schemas.

All data is synthetic, including the people, their tax IDs and contact details, and the
deliberately malformed lines and message bodies. Values are drawn from small pools to produce duplicate keys,
tied timestamps and near-zero balances. The data is skewed: a third of the rows belong to one account.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from arqueo.sources import tables
from arqueo.sources.tables import Table

EXISTING_ACCOUNT_IDS = 201
STORED_NUMBERS = [EXISTING_ACCOUNT_IDS, *range(1, 16), *range(100_000, 100_012)]
# Some of these accounts are created by account-opening requests; the rest never exist.
UNKNOWN_ACCOUNT_IDS = [77, *range(100_012, 100_018), 900_000]

_IDS = [
    None,
    "",
    " ",
    "+7",
    "007",
    " 12\t",
    "7.0",
    "x",
    "2147483647",
    "2147483648",
    "-3",
    "٣",
]
_DATES = [
    None,
    "",
    "2024-02-29",
    " 29/02/2024\t",
    "2023/02/29",
    "31-04-2025",
    "07/25/2025",
    "2024-6-3",
    "2024/01-02",
]
_DATES += [
    "0000-01-01",
    "0001-01-01",
    "31/12/9999",
    "1582-10-10",
    "2025-06-30",
    "01-07-2025",
    "2025-01-01x",
]
_AMOUNTS = [
    None,
    "",
    "0",
    "0.00",
    "-0.001",
    "0.004",
    "0.005",
    "-2.345",
    "1 500",
    ".5",
    "340.",
    "2e3",
    "-3e2",
    "-1.50e1",
]
_AMOUNTS += [
    "+12",
    "1,5",
    "5d",
    "NaN",
    "-",
    "9999999999999.99",
    "9999999999999.995",
    "1e16",
    "-1 200.50",
]
_EDGE_CASE_DECIMALS = [
    None,
    *map(Decimal, ["0", "-5", "0.99", "1500", "1500.50", "201000"]),
]
_NAMES = [
    None,
    "",
    "\t",
    "Unknown",
    " UNKNÓWN ",
    "Ana Mir",
    "ana mir",
    "Ána Mir ",
    "Señor Ramón Toro",
    "100% Zoe",
    "😀",
]
_TEXTS = [
    None,
    "",
    " ",
    "Café Uno",
    'dijo "hola", y',
    "😀" * 24,
    "😀" * 25,
    "x" * 1200,
    " Giro en cajero",
]


def write_table(output_dir: Path, table: Table, rows: list[dict]) -> None:
    """Write the rows as the table's Parquet file; missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema)),
        output_dir / f"{table.name}.parquet",
    )


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    generator = _EdgeCaseDataGenerator(seed)
    for table, make_row, row_count in (
        (tables.LEGACY_TRANSACTIONS, generator.transaction, 600),
        (tables.LEGACY_INTEREST, generator.interest, 600),
        (tables.LEGACY_MOVEMENTS, generator.movement, 900),
        (tables.CLIENTS, generator.client, 12),
        (tables.ACCOUNTS, generator.account_row, len(STORED_NUMBERS)),
        (tables.PAYMENTS, generator.payment, 500),
        (tables.WITHDRAWALS, generator.withdrawal, 150),
        (tables.REQUESTS, generator.request, 900),
        (tables.CLIENT_REQUESTS, generator.client_request, 700),
        (tables.MESSAGES, generator.message, 900),
    ):
        write_table(
            output_dir,
            table,
            generator.sample(
                [make_row(index) for index in range(row_count)], row_count
            ),
        )
    log_rows = [generator.log_line(index) for index in range(700)]
    write_table(
        output_dir,
        tables.ATM_LOG,
        generator.sample(log_rows + log_rows[::9], len(log_rows + log_rows[::9])),
    )
    write_table(output_dir, tables.DELIVERED_LINES, generator.deliveries())


class _EdgeCaseDataGenerator(Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.8 else self.choice(edge_cases)

    def account(self) -> int:
        return (
            EXISTING_ACCOUNT_IDS
            if self.random() < 1 / 3
            else self.mostly(self.choice(STORED_NUMBERS), *UNKNOWN_ACCOUNT_IDS)
        )

    def time(self, days: int = 3) -> datetime:
        """Return a timestamp near midnight, in a range starting on the night of Santiago's spring DST transition."""
        return datetime(2026, 9, 5, 23, 30) + timedelta(
            self.randrange(days), 60 * self.choice([0, 1, 9, 10, 29, 45, 91])
        )

    def money(self) -> Decimal:
        return Decimal(
            self.mostly(
                self.choice(["1000", "2000", "3000"]),
                "1",
                "2.50",
                "3.50",
                "1000000",
                "1234567.89",
            )
        )

    def reference(self) -> str:
        return self.mostly(f"R{self.randrange(900)}", "R1", "r1", "R1 ", "R2-O", "R2")

    def dirty_date(self) -> str:
        day = date(2023, 1, 1) + timedelta(self.randrange(0, 1000, 40))
        return self.mostly(
            day.strftime(self.choice(["%Y-%m-%d", "%Y/%m/%d", "%d-%m-%Y", "%d/%m/%Y"])),
            *_DATES,
        )

    def transaction(self, index: int) -> dict:
        return dict(
            linea=index,
            id=self.mostly(str(self.randrange(300)), *_IDS),
            fecha=self.dirty_date(),
            monto=self.mostly(str(self.money()), *_AMOUNTS),
            tipo=self.mostly(
                self.choice(["credito", "debito"]),
                None,
                "",
                " CRÉDITO",
                "débito\t",
                "otro" * 90,
            ),
        )

    def interest(self, index: int) -> dict:
        return dict(
            linea=index,
            cuenta_id=self.mostly(str(self.account()), *_IDS),
            nombre=self.choice(_NAMES),
            saldo=self.mostly(str(self.money()), *_AMOUNTS),
            edad=self.choice([None, "", "17", "18", "120", "+121", "40", "x"]),
            tipo=self.mostly(
                self.choice(["ahorro", "prestamo", "hipoteca"]),
                None,
                "-1",
                "Préstamo ",
                "corriente",
            ),
        )

    def movement(self, index: int) -> dict:
        return dict(
            linea=index,
            cuenta_id=self.mostly(str(self.account()), *_IDS),
            fecha=self.dirty_date(),
            transaccion=self.mostly(
                self.choice(["deposito", "retiro", "compra", "pago"]),
                None,
                " DEPÓSITO",
                "giro",
            ),
            monto=self.mostly(str(self.money()), *_AMOUNTS),
            descripcion=self.choice(_TEXTS),
        )

    def deliveries(self) -> list[dict]:
        def make_csv_line(row: dict) -> str:
            fields = [field or "" for field in list(row.values())[1:]]
            escaped_fields = (
                (
                    '"' + field.replace('"', '""') + '"'
                    if set(field) & set('",')
                    else field
                )
                for field in fields
            )
            text = ",".join(escaped_fields)
            return self.mostly(
                text,
                text,
                "",
                " \t",
                f"{text},",
                f'"{text}',
                f'a"b{text}',
                f'"#"x{text}',
                "#,\\",
                f"{text}\r",
            )

        file_specs = {
            f"transacciones_{suffix}.csv": (self.transaction, 80)
            for suffix in ("b", "a", "c d", "é+%41", "z=1")
        }
        file_specs |= {
            "intereses_1.csv": (self.interest, 60),
            "anuales_1.csv": (self.movement, 60),
        }
        file_specs |= {
            "transacciones_vacio.csv": (self.transaction, 0),
            "otros_1.csv": (self.transaction, 5),
        }
        file_specs |= {"transacciones_roto.csv": (self.movement, 90)}
        return [
            dict(
                archivo=file_name,
                numero=index + 1,
                texto=make_csv_line(make_row(index)) if index else "cabecera",
            )
            for file_name, (make_row, row_count) in file_specs.items()
            for index in range(row_count + 1)
        ]

    def client(self, index: int) -> dict:
        return dict(
            cliente_id=index,
            rut=["11111111-1", "10000013-K"][index] if index < 2 else f"{index}-0",
            nombre=self.choice(_NAMES[1:]),
            email=self.choice([None, "a@example.test"]),
            segmento=self.choice(["PERSONA", "PYME"]),
            estado="INACTIVO" if index % 3 == 2 else "ACTIVO",
            creado_en=self.time(),
            actualizado_en=self.time(9),
        )

    def account_row(self, index: int) -> dict:
        is_hot_key = STORED_NUMBERS[index] == EXISTING_ACCOUNT_IDS
        return dict(
            cuenta_id=STORED_NUMBERS[index],
            cliente_id=self.choice([None, 1, 1, 2, 5, 99]),
            nombre=self.choice([*_NAMES, "Sin Identificar"]),
            tipo=self.choice(
                [None, "ahorro", "corriente", "prestamo", "hipoteca", "Ahorro"]
            ),
            estado=(
                None
                if is_hot_key
                else self.mostly(
                    self.choice([None, "ACTIVA"]), "BLOQUEADA", "CERRADA", "otra"
                )
            ),
            saldo_final=self.choice(
                [
                    None,
                    *map(Decimal, ["0", "-1000", "999.99", "3000", "5000", "2500000"]),
                ]
            ),
        )

    def payment(self, index: int) -> dict:
        payment_type = self.mostly(
            self.choice(["DEPOSITO", "TRANSFERENCIA", "PAGO"]), "TRANSFERENCIA", "pago"
        )
        return dict(
            pago_id=index * 3,
            referencia=self.mostly(f"P{index}", self.reference()),
            tipo=payment_type,
            cuenta_origen=self.mostly(
                None if payment_type == "DEPOSITO" else self.account(),
                None,
                EXISTING_ACCOUNT_IDS,
            ),
            cuenta_destino=self.mostly(
                None if payment_type == "PAGO" else self.account(),
                None,
                EXISTING_ACCOUNT_IDS,
            ),
            monto=self.money(),
            glosa=self.choice([None, "", "Luz", " LÚZ", "Agua"]),
            saldo_resultante=self.mostly(self.money(), None),
            creado_en=self.time(40),
        )

    def withdrawal(self, index: int) -> dict:
        return dict(
            operacion_id=index * 3,
            referencia=self.mostly(f"P{index}", self.reference(), ""),
            tipo="RETIRO",
            cuenta_id=self.account(),
            monto=self.money(),
            saldo_anterior=self.mostly(self.money(), None),
            saldo_resultante=self.mostly(self.money(), None),
            ocurrido_en=self.time(40),
        )

    def request(self, index: int) -> dict:
        operations = [
            "DEPOSITO",
            "TRANSFERENCIA",
            "PAGO",
            "RETIRO",
            "APERTURA",
            "MANTENIMIENTO",
            "CIERRE",
            "OTRA",
        ]
        operation = self.choices(operations, [5, 9, 4, 6, 1.2, 2, 1, 0.2])[0]
        account_id = self.account()
        use_edge_case_amount = self.random() < 0.1
        return dict(
            solicitud_id=index - 5,
            recibida_en=self.time(6),
            operacion=(
                "RETIRO"
                if (operation, account_id) == ("CIERRE", EXISTING_ACCOUNT_IDS)
                else operation
            ),
            cuenta_id=self.mostly(account_id, account_id, account_id, None),
            cuenta_destino=self.mostly(self.account(), self.account(), None),
            cliente_id=self.mostly(self.randrange(14), None),
            monto=(
                self.choice(_EDGE_CASE_DECIMALS)
                if use_edge_case_amount
                else self.money()
            ),
            referencia=self.mostly(
                self.reference(), None, "\t", "x" * 60, "x" * 61, "P3", self.reference()
            ),
            glosa=self.mostly("Luz", None, " ", "😀" * 120, "x" * 121, "Agua", "Gas"),
            terminal=self.mostly("T1", None),
            tipo=self.mostly(self.choice(["ahorro", "hipoteca"]), None, "Ahorro"),
            estado=self.mostly("ACTIVA", "BLOQUEADA", "BLOQUEADA", "CERRADA", None),
        )

    def client_request(self, index: int) -> dict:
        valid_ruts = [
            "12345678-5",
            "12.345.678-5",
            "9876543-3",
            " 16789012-1",
            "11111111-1",
            "10000013-k",
        ]
        return dict(
            solicitud_id=index,
            recibida_en=self.time(9),
            operacion=self.mostly(
                self.choice(["ALTA", "PERFIL", "ESTADO"]), "PERFIL", "BAJA"
            ),
            cliente_id=self.mostly(self.choice([1, 1, 1, *range(6)]), None, 99),
            rut=self.mostly(
                self.choice(valid_ruts),
                None,
                "\t",
                ". .",
                "12345678-4",
                "123-4",
                "12345678-5\n",
                "abcdefgh-1",
            ),
            nombre=self.mostly(
                self.choice(["Ana", " Ana\t", "Eva"]), *_NAMES, "n" * 100, "n" * 101
            ),
            email=self.mostly(
                None,
                "",
                "a@example.test",
                "a@",
                "a@b@c",
                "a @b",
                "a@b\n",
                "a@" + "b" * 119,
            ),
            telefono=self.mostly(
                None, "+56900000000", "12345678", "1234567", "12345678\n", ""
            ),
            direccion=self.mostly(None, "Calle Falsa 1", "d" * 160, "d" * 161),
            fecha_nacimiento=self.mostly(
                None, date(1980, 1, 1), date(2026, 9, 5), date(2026, 9, 6)
            ),
            segmento=self.choice(
                [None, None, "PERSONA", "PYME", self.mostly("PYME", "pyme")]
            ),
            estado=self.mostly(self.choice(["ACTIVO", "INACTIVO"]), None, "activo"),
        )

    def message(self, index: int) -> dict:
        is_alert = self.random() < 0.25
        event_time = self.mostly(
            self.time().isoformat(timespec=self.choice(["seconds", "microseconds"])),
            None,
            "ayer",
        )
        amounts = [
            self.mostly(
                float(self.money()), None, 0, -2500.5, 0.005, 7, "12", 1e30, 1.5e3
            )
            for _ in range(2)
        ]
        body = {
            "cuentaId": self.mostly(self.account(), None, None, "7", 1.5, 2**63),
            "monto": amounts[0],
        }
        if is_alert:
            body |= {
                "alertaId": self.mostly(f"ALR-P{self.randrange(200)}", None, ""),
                "detectadaEn": event_time,
            }
            body |= {
                "tipo": self.mostly("MONTO_INUSUAL", "OTRA", None),
                "severidad": self.choice(["ALTA", "alta", None]),
            }
        else:
            event_types = [
                "DEPOSITO",
                "PAGO",
                "APERTURA",
                "CIERRE",
                "TRANSFERENCIA_ENVIADA",
                "otro",
                None,
                5,
            ]
            body |= {
                "eventoId": self.mostly(f"P{self.randrange(500)}", None, "P1", "P2-O"),
                "ocurridoEn": event_time,
            }
            body |= {
                "tipo": self.choice(["RETIRO", "RETIRO", self.choice(event_types)]),
                "saldoResultante": amounts[1],
            }
        text = json.dumps(
            body
            | self.mostly(
                {}, {"extra": {"monto": "x"}}, {"canal": "ATM"}, {"MONTO": []}
            )
        )
        edge_case_bodies = [
            None,
            "",
            "{}",
            "null",
            text[:30],
            f"[{text}]",
            f"{text} x",
            f"{text},{text}",
            f"\n {text}\n",
        ]
        return dict(
            mensaje_id=index,
            recibido_en=self.time(5),
            topico="alertas" if is_alert else "transaccion",
            clase=self.mostly(
                *["alertaSeguridad" if is_alert else "eventoTransaccion"] * 4,
                None,
                "alertaSeguridad",
            ),
            cuerpo=self.mostly(text, *edge_case_bodies),
        )

    def log_line(self, index: int) -> dict:
        common_fields = f"terminal={self.choice(['T1', 'T1', 'T2', 'cuenta=9'])} cuenta={self.mostly(self.account(), '007')}"
        amount = self.mostly("1000", "1000.0", "2000.55")
        request_fields = f"{common_fields} monto={amount} referencia={self.mostly(f'P{self.randrange(90)}', 'P1')}"
        confirmation_line = f"RETIRO_CONFIRMADO {request_fields} saldo=5 duplicado={self.choice(['true', 'false'])}"
        text = self.choice(
            [
                f"CONSULTA_SALDO {common_fields}",
                f"RETIRO_SOLICITADO {request_fields}",
                confirmation_line,
            ]
        )
        malformed_lines = [
            "",
            text[:25],
            f"{text} ",
            f" {text}",
            text.replace(" ", "  ", 1),
            text.replace("1000", "1000.123"),
        ]
        offset = timedelta(seconds=self.choice([0, 0, 30, 59.999999, 60, 60.000001]))
        return dict(
            linea_id=index,
            registrado_en=self.time(1) + offset,
            texto=self.mostly(text, *malformed_lines),
        )
