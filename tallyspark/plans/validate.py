"""Validation of insert batches: defaults, keys, typed values and every rule check.

``BatchValidation`` wires the steps together once, so that the loaders, the
check jobs and the data-quality summary all see the same lines and the same
new keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import batch_checks as checks
from ..sources import batches as b


class BatchValidation:
    """All validation outputs for one set of merchant and transaction batches."""

    def __init__(
        self,
        merchant_batches: DataFrame,
        txn_batches: DataFrame,
        merchants: DataFrame,
        txns: DataFrame,
        load_time=b.DEFAULT_LOAD_TIME,
        seed: int = b.ID_SEED,
    ):
        self.merchant_batches = merchant_batches
        self.txn_batches = txn_batches
        self.merchants = merchants
        self.txns = txns
        self.load_time = load_time
        self.seed = seed

    @cached_property
    def merchant_defaulted(self) -> DataFrame:
        return b.apply_merchant_defaults(self.merchant_batches, self.load_time)

    @cached_property
    def txn_defaulted(self) -> DataFrame:
        return b.apply_txn_defaults(self.txn_batches, self.load_time)

    @cached_property
    def keyed(self) -> DataFrame:
        """``table_name, batch_id, line_no, id, assigned`` for every line of both tables.

        Checkpointed: every later step must see the same keys, and the key
        search reads every stored id once.
        """
        existing = (
            self.merchants.select("id")
            .unionByName(self.txns.select("id"))
            .unionByName(self.merchant_batches.select("id"))
            .unionByName(self.txn_batches.select("id"))
        )
        return b.assign_ids(self.merchant_batches, self.txn_batches, existing, self.seed).checkpoint()

    def _ids(self, table: str) -> DataFrame:
        """The key of every line, merged with the lines: a broadcast would take one table's keys through the driver."""
        return self.keyed.where(F.col("table_name") == table).select("batch_id", "line_no", "id").hint("merge")

    @cached_property
    def merchant_conformed(self) -> DataFrame:
        return b.conform_merchant_batch(self.merchant_defaulted)

    @cached_property
    def txn_conformed(self) -> DataFrame:
        return b.conform_txn_batch(self.txn_defaulted)

    @cached_property
    def merchant_lines(self) -> DataFrame:
        """Typed merchant lines with their key, ``created_at`` and ``errors``."""
        typed = b.conform_merchant_batch(self.merchant_defaulted, keep=("created_at",))
        return typed.join(self._ids(b.MERCHANT_BATCHES), ["batch_id", "line_no"])

    @cached_property
    def txn_lines(self) -> DataFrame:
        """Typed transaction lines with their key, merchant, ``created_at`` and ``errors``."""
        typed = b.conform_txn_batch(self.txn_defaulted, keep=("merchant_id", "created_at"))
        return typed.join(self._ids(b.TXN_BATCHES), ["batch_id", "line_no"])

    @cached_property
    def single_line(self) -> DataFrame:
        """Violations a line has on its own: conform errors, not-null, domain and positive.

        Assigned keys are never NULL, so none of these needs the key search.
        """
        return checks.line_violations(
            self.merchant_conformed, b.conform_txn_batch(self.txn_defaulted, keep=("merchant_id",))
        )

    def _rule(self, rule: str) -> DataFrame:
        return self.single_line.where(F.col("rule") == rule)

    def not_null(self) -> DataFrame:
        return self._rule("not_null")

    def domains(self) -> DataFrame:
        return self._rule("domain")

    def positive_amount(self) -> DataFrame:
        return self._rule("positive")

    @cached_property
    def given_keys(self) -> DataFrame:
        """``table_name, batch_id, line_no, id`` of the lines that sent their own key."""
        def given(lines: DataFrame, table: str) -> DataFrame:
            return lines.where(~b.omitted("id")).select(F.lit(table).alias("table_name"), "batch_id", "line_no", "id")

        return given(self.merchant_batches, b.MERCHANT_BATCHES).unionByName(given(self.txn_batches, b.TXN_BATCHES))

    def primary_key(self) -> DataFrame:
        """Repeated or already stored keys after key assignment.

        New keys are chosen to equal no stored key, no sent key and no other new
        key, so only keys the senders gave can break the rule, and the check
        runs on those without waiting for the key search.
        """
        return checks.check_primary_key(
            self.given_keys, {b.MERCHANT_BATCHES: self.merchants.select("id"), b.TXN_BATCHES: self.txns.select("id")}
        )

    def foreign_key(self) -> DataFrame:
        return checks.check_foreign_key(self.txn_defaulted, self.merchants)

    def violations(self) -> DataFrame:
        """Every distinct violation row of both tables."""
        return self.single_line.unionByName(self.primary_key()).unionByName(self.foreign_key()).distinct()

    def summary(self) -> DataFrame:
        return checks.integrity_summary(self.violations())
