"""ABI definitions of contract events.

A log's first topic identifies its event. Indexed fields are stored in the remaining topics, and
non-indexed fields are stored as consecutive words in the log data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

ABI_TYPE_PATTERN = r"^(?:address|(u?int)(\d{0,3}))$"
ADDRESS_BITS = 160
WORD_BITS = 256


@dataclass(frozen=True)
class Field:
    """An event field. `abi_type` must be `address`, `uintN` or `intN`."""

    name: str
    abi_type: str
    indexed: bool = False

    def __post_init__(self) -> None:
        if (
            not re.match(ABI_TYPE_PATTERN, self.abi_type)
            or not 0 < self.bits <= WORD_BITS
        ):
            raise ValueError(
                f"Field {self.name} has the unsupported type {self.abi_type!r}."
            )

    @property
    def is_address(self) -> bool:
        return self.abi_type == "address"

    @property
    def signed(self) -> bool:
        return self.abi_type.startswith("int")

    @property
    def bits(self) -> int:
        if self.is_address:
            return ADDRESS_BITS
        return int(re.match(ABI_TYPE_PATTERN, self.abi_type)[2] or WORD_BITS)

    @property
    def is_wide(self) -> bool:
        """Whether the field is numeric and can overflow a 32-bit integer column."""
        return not self.is_address and self.bits - self.signed > 31


@dataclass(frozen=True)
class Event:
    """An event definition. `contract` is the output column name for the emitting address."""

    name: str
    topic: str
    contract: str
    fields: tuple[Field, ...]

    @property
    def indexed_fields(self) -> list[Field]:
        return [field for field in self.fields if field.indexed]

    @property
    def data_fields(self) -> list[Field]:
        return [field for field in self.fields if not field.indexed]


# ERC-20 Transfer and Uniswap v3 Swap events. Each topic is the Keccak-256 hash of the signature.
TRANSFER = Event(
    name="transfer",
    topic="0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    contract="token_address",
    fields=(
        Field("from_address", "address", indexed=True),
        Field("to_address", "address", indexed=True),
        Field("amount_raw", "uint256"),
    ),
)
SWAP = Event(
    name="swap",
    topic="0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67",
    contract="pool_address",
    fields=(
        Field("sender", "address", indexed=True),
        Field("recipient", "address", indexed=True),
        Field("amount0_raw", "int256"),
        Field("amount1_raw", "int256"),
        Field("sqrt_price_x96", "uint160"),
        Field("liquidity", "uint128"),
        Field("tick", "int24"),
    ),
)
