"""Sequential reference implementation of the ledger rules, used to validate the distributed settlement."""

from collections.abc import Collection
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

PAYMENT_OPERATIONS = ("DEPOSITO", "TRANSFERENCIA", "PAGO")
ALL_OPERATIONS = (*PAYMENT_OPERATIONS, "RETIRO", "APERTURA", "MANTENIMIENTO", "CIERRE")
ACCOUNT_TYPES = ("ahorro", "corriente", "prestamo", "hipoteca")


def is_blank(text: str | None) -> bool:
    return all(character <= " " for character in text or "")


class SerialLedger:
    """Process a dataset's requests, recording ``results`` by request ID, ``accounts``, ``events`` and ``alerts``."""

    def __init__(
        self,
        data_dir: str,
        operations: Collection[str] = ALL_OPERATIONS,
        cash_needs_active: bool = False,
    ):
        def read_sorted_rows(table_name: str, *sort_columns: str) -> list[dict]:
            rows = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
            return sorted(
                rows, key=lambda row: [row[column] for column in sort_columns]
            )

        self.cash_needs_active = cash_needs_active
        self.clients = {
            client["cliente_id"]: client for client in read_sorted_rows("clientes")
        }
        self.accounts = {
            row["cuenta_id"]: {
                **row,
                "estado": row["estado"] or "ACTIVA",
                "saldo_final": row["saldo_final"] or Decimal(0),
            }
            for row in read_sorted_rows("cuentas")
        }
        self.starting_total = self.total()
        self.next_number = max([99_999, *self.accounts]) + 1
        self.paid = {
            row["referencia"]: row
            for row in reversed(read_sorted_rows("pagos", "creado_en", "pago_id"))
        }
        self.withdrawn = {
            row["referencia"]: row
            for row in reversed(
                read_sorted_rows("operaciones_atm", "ocurrido_en", "operacion_id")
            )
        }
        self.results = {}
        self.events = []
        self.alerts = []
        self.closing_totals = {}
        handlers = {
            "RETIRO": self._withdraw,
            "APERTURA": self._open,
            "MANTENIMIENTO": self._change,
            "CIERRE": self._change,
        }
        requests = [
            row
            for row in read_sorted_rows("solicitudes", "recibida_en", "solicitud_id")
            if row["operacion"] in operations
        ]
        for request, next_request in zip(requests, [*requests[1:], None]):
            self.request = self.results[request["solicitud_id"]] = {
                **request,
                "saldo": None,
                "original": None,
            }
            self.request["resultado"] = handlers.get(request["operacion"], self._pay)(
                **request
            )
            if (
                not next_request
                or next_request["recibida_en"].date() != request["recibida_en"].date()
            ):
                self.closing_totals[request["recibida_en"].date()] = self.total()

    def total(self) -> Decimal:
        return sum(account["saldo_final"] for account in self.accounts.values())

    def _pay(
        self, operacion, cuenta_id, cuenta_destino, monto, referencia, glosa, **_
    ) -> str:
        account_ids = (
            [cuenta_id, cuenta_destino] if operacion == "TRANSFERENCIA" else [cuenta_id]
        )
        if (
            None in (*account_ids, monto)
            or monto < 1
            or is_blank(referencia)
            or len(referencia) > 60
        ):
            return "DATOS_INVALIDOS"
        if len(glosa or "") > 120 or (operacion == "PAGO" and is_blank(glosa)):
            return "DATOS_INVALIDOS"
        if len(set(account_ids)) < len(account_ids):
            return "MISMA_CUENTA"
        if any(account_id not in self.accounts for account_id in account_ids):
            return "NO_ENCONTRADO"
        if referencia in self.paid:
            self.request["original"] = self.paid[referencia]
            return "DUPLICADO"
        if not all(
            self._is_operative(account_id, referencia) for account_id in account_ids
        ):
            return "CUENTA_NO_OPERATIVA"
        if operacion != "DEPOSITO" and monto > self.accounts[cuenta_id]["saldo_final"]:
            return "SALDO_INSUFICIENTE"
        if operacion == "TRANSFERENCIA":
            self._move(
                cuenta_id, -monto, "TRANSFERENCIA_ENVIADA", f"{referencia}-O", "PAGOS"
            )
            self._move(
                cuenta_destino,
                monto,
                "TRANSFERENCIA_RECIBIDA",
                f"{referencia}-D",
                "PAGOS",
            )
        else:
            self._move(
                cuenta_id,
                monto if operacion == "DEPOSITO" else -monto,
                operacion,
                referencia,
                "PAGOS",
            )
        self.paid[referencia] = {"saldo_resultante": self.request["saldo"]}
        if monto >= 1_000_000:
            detail = "operacion igual o superior al umbral de 1000000"
            self._alert(
                f"ALR-{referencia}", "MONTO_INUSUAL", "MEDIA", cuenta_id, detail
            )
        return "APLICADO"

    def _withdraw(
        self, solicitud_id, cuenta_id, monto, referencia, terminal, **_
    ) -> str:
        if cuenta_id is None or monto is None or monto <= 0:
            return "DATOS_INVALIDOS"
        if not 1000 <= monto <= 200_000:
            return "MONTO_MINIMO" if monto < 1000 else "MONTO_MAXIMO"
        if monto % 1000:
            return "DENOMINACION"
        if not is_blank(referencia) and referencia in self.withdrawn:
            if self.withdrawn[referencia]["cuenta_id"] != cuenta_id:
                return "OPERACION_INVALIDA"
            self.request["original"] = self.withdrawn[referencia]
            return "DUPLICADO"
        if cuenta_id not in self.accounts:
            return "CUENTA_NO_ENCONTRADA"
        event_id = (
            f"{terminal or ''}-{solicitud_id}" if is_blank(referencia) else referencia
        )
        if self.cash_needs_active and not self._is_operative(cuenta_id, event_id):
            return "CUENTA_NO_OPERATIVA"
        prior_balance = self.accounts[cuenta_id]["saldo_final"]
        if monto > prior_balance:
            return "SALDO_INSUFICIENTE"
        self._move(cuenta_id, -monto, "RETIRO", event_id, "ATM")
        receipt = {
            "cuenta_id": cuenta_id,
            "monto": monto,
            "saldo_anterior": prior_balance,
            "saldo_resultante": prior_balance - monto,
        }
        self.request["original"] = self.withdrawn[referencia] = receipt
        return "APLICADO"

    def _open(self, cliente_id, tipo, monto, **_) -> str:
        self.request["cuenta_id"] = None
        if cliente_id is None or (monto or 0) < 0 or tipo not in ACCOUNT_TYPES:
            return "DATOS_INVALIDOS"
        if cliente_id not in self.clients:
            return "CLIENTE_INEXISTENTE"
        if self.clients[cliente_id]["estado"] != "ACTIVO":
            return "CLIENTE_INACTIVO"
        account_id = self.request["cuenta_id"] = self.next_number
        self.next_number += 1
        self.accounts[account_id] = dict(
            cuenta_id=account_id,
            cliente_id=cliente_id,
            tipo=tipo,
            estado="ACTIVA",
            saldo_final=Decimal(0),
            cerrada_en=None,
        )
        self._move(
            account_id, monto or 0, "APERTURA", f"APERTURA-{account_id}", "SUCURSAL"
        )
        return "APLICADO"

    def _change(self, operacion, cuenta_id, tipo, estado, recibida_en, **_) -> str:
        is_closing = operacion == "CIERRE"
        if cuenta_id is None or not (
            is_closing
            or (
                tipo in (None, *ACCOUNT_TYPES)
                and estado in (None, "ACTIVA", "BLOQUEADA")
            )
        ):
            return "DATOS_INVALIDOS"
        if cuenta_id not in self.accounts:
            return "NO_ENCONTRADA"
        account = self.accounts[cuenta_id]
        if account["estado"] == "CERRADA":
            return "CUENTA_CERRADA"
        if not is_closing:
            account.update(
                tipo=tipo or account["tipo"], estado=estado or account["estado"]
            )
            self.request["saldo"] = account["saldo_final"]
            return "APLICADO"
        if account["saldo_final"]:
            return "SALDO_PENDIENTE"
        account.update(estado="CERRADA", cerrada_en=recibida_en)
        self._move(cuenta_id, 0, "CIERRE", f"CIERRE-{cuenta_id}", "SUCURSAL")
        return "APLICADO"

    def _is_operative(self, account_id: int, reference: str) -> bool:
        status = self.accounts[account_id]["estado"]
        if status != "ACTIVA":
            detail = f"intento de operar sobre una cuenta en estado {status}"
            self._alert(
                f"ALR-{reference}-{account_id}",
                "CUENTA_NO_OPERATIVA",
                "ALTA",
                account_id,
                detail,
            )
        return status == "ACTIVA"

    def _move(
        self,
        account_id: int,
        amount: Decimal,
        event_type: str,
        event_id: str,
        channel: str,
    ) -> None:
        self.accounts[account_id]["saldo_final"] += amount
        balance = self.accounts[account_id]["saldo_final"]
        if account_id == self.request["cuenta_id"]:
            self.request["saldo"] = balance
        self.events.append(
            dict(
                solicitud_id=self.request["solicitud_id"],
                tipo=event_type,
                evento_id=event_id,
                cuenta_id=account_id,
                monto=abs(amount),
                saldo_resultante=balance,
                canal=channel,
                ocurrido_en=self.request["recibida_en"],
            )
        )

    def _alert(
        self,
        alert_id: str,
        alert_type: str,
        severity: str,
        account_id: int,
        detail: str,
    ) -> None:
        self.alerts.append(
            dict(
                solicitud_id=self.request["solicitud_id"],
                alerta_id=alert_id,
                tipo=alert_type,
                severidad=severity,
                cuenta_id=account_id,
                monto=self.request["monto"],
                detalle=detail,
                detectada_en=self.request["recibida_en"],
            )
        )
