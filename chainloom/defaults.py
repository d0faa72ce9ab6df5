"""Default chain, token, pool and market settings for jobs."""

from datetime import date

CHAIN = "ethereum"

# The USDC token, and the Uniswap v3 USDC/WETH pool in which it is token0.
TOKEN = "0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48"
TOKEN_DECIMALS = 6
POOL = "0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640"

# The exchange and pair names as they appear in trade tables.
EXCHANGE = "uniswap"
PAIR = ("USDC", "WETH")

# The sender of mints and the recipient of burns.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# The block used for spot checks. Log scans run from it through LAST_SCANNED_BLOCK, inclusive.
SPOT_CHECK_BLOCK = 24060957
LAST_SCANNED_BLOCK = 27000000

# End date of trailing reports. A parameter rather than today's date, so runs are reproducible.
REPORT_DAY = date(2025, 11, 30)

# A replayed catch-up runs at the start of each of these days.
CATCH_UP_DAYS = (date(2025, 12, 15), date(2026, 1, 1), date(2026, 1, 17))
