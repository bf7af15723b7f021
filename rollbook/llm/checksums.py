"""Checksum validators that distinguish real credentials from false positives."""

import hashlib
import string
import zlib

# Encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters are the base-62 CRC-32 of the payload after ``_``."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check that the decoded token ends in the first four bytes of its payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    data = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Check the Bech32 checksum over the prefix and data, which are separated by the last ``1``."""
    prefix, _, data = token.lower().rpartition("1")
    hrp = prefix.encode()
    checksum = 1
    for value in [
        *(c >> 5 for c in hrp),
        0,
        *(c & 31 for c in hrp),
        *map(BECH32.index, data),
    ]:
        overflow, checksum = divmod(checksum * 32 + value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (overflow >> bit & 1)
    return checksum == 1


def passes_luhn(number: str) -> bool:
    """Check the Luhn (mod 10) checksum, ignoring non-digit characters."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
