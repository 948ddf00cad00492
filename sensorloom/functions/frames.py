"""Column expressions that encode and decode the broker wire format.

A frame consists of magic byte 0, a four-byte big-endian schema id and one Avro binary datum. This
module does not require the optional spark-avro package.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.payloads import MAX_VARINT_BYTES, float_bytes

HEADER_BYTES = 5

# String and array lengths are 32-bit integers.
_MAX_SIZE_BYTES = 5
# Zero or more bytes with the continuation bit set, followed by one without it.
_VARINT_IN_HEX = "^(?:[89A-F].)*[0-7]."


def frame(schema_id: int, *fields: Column) -> Column:
    """Build a frame from already encoded `fields`. Return null if any field is null."""
    return F.concat(F.lit(b"\x00" + schema_id.to_bytes(4, "big")), *fields)


def encode_long(value: Column) -> Column:
    """Encode a bigint as a minimal-length zigzag varint."""
    value = value.cast("long")
    return _encode_varint(
        F.shiftleft(value, 1).bitwiseXOR(F.shiftright(value, 63)), MAX_VARINT_BYTES
    )


def encode_string(text: Column) -> Column:
    """Encode a string as length-prefixed UTF-8 bytes."""
    return F.concat(_encode_size(F.octet_length(text)), text.cast("binary"))


def encode_strings(strings: Column) -> Column:
    """Encode an array of non-null strings."""
    # array_join only accepts strings, so round-trip the encoded items through hex.
    hex_items = F.transform(strings, lambda text: F.hex(encode_string(text)))
    return _encode_array_block(
        F.array_size(strings), F.unhex(F.array_join(hex_items, ""))
    )


def encode_floats(values: Column) -> Column:
    """Encode an array of non-null floats, preserving all bits except NaN payloads."""
    return _encode_array_block(F.array_size(values), float_bytes(values))


def extract_schema_id(message: Column) -> Column:
    """Return the schema id from the header of `message`, or null if the header is invalid."""
    has_header = (F.octet_length(message) >= HEADER_BYTES) & (
        F.substring(message, 1, 1) == b"\x00"
    )
    return F.when(has_header, _decode_unsigned(F.substring(message, 2, 4)))


def decode_string_frame(message: Column) -> Column:
    """Decode a frame's payload. Return null unless it is exactly one valid UTF-8 string."""
    size = F.octet_length(message) - HEADER_BYTES
    prefix = F.substring(message, HEADER_BYTES + 1, MAX_VARINT_BYTES)
    varint_size = F.shiftright(
        F.length(F.regexp_substr(F.hex(prefix), F.lit(_VARINT_IN_HEX))), 1
    )

    def accumulate_byte(acc: Column, position: Column) -> Column:
        byte = _decode_unsigned(F.substr(prefix, position, F.lit(1)))
        return F.shiftleft(acc, 7).bitwiseOR(byte.bitwiseAND(0x7F))

    zigzag = F.aggregate(
        F.sequence(varint_size, F.lit(1)), F.lit(0).cast("long"), accumulate_byte
    )
    # Fast path: almost all ids have a one-byte length prefix, which avoids the full varint parse.
    is_short = size.between(1, 64) & (
        F.substring(prefix, 1, 1) == _encode_byte((size - 1) * 2)
    )
    offset = F.when(is_short, 1).when(zigzag == (size - varint_size) * 2, varint_size)
    return F.try_validate_utf8(
        F.substr(message, offset + (HEADER_BYTES + 1)).cast("string")
    )


def _encode_byte(number: Column) -> Column:
    return F.substr(F.lit(bytes(range(256))), number.cast("int") + 1, F.lit(1))


def _decode_unsigned(big_endian: Column) -> Column:
    return F.conv(F.hex(big_endian), 16, 10).try_cast("long")


def _encode_varint(bits: Column, max_bytes: int) -> Column:
    """Encode seven bits per byte, low bits first, with a continuation bit on all but the last."""
    if max_bytes == 1:
        return _encode_byte(bits)
    high_bits = F.shiftrightunsigned(bits, 7)
    multi_byte = F.concat(
        _encode_byte(bits.bitwiseAND(0x7F) + 0x80),
        _encode_varint(high_bits, max_bytes - 1),
    )
    return F.when(high_bits == 0, _encode_byte(bits)).otherwise(multi_byte)


def _encode_size(size: Column) -> Column:
    """Encode a string or array length as a zigzag varint.

    Multi-byte lengths are rare, so they are handled in a lambda, which Spark interprets. Running
    codegen for that case on every field would produce a method too large for the JVM to optimise.
    """
    zigzag = size.cast("long") * 2
    multi_byte = F.transform(
        F.array(zigzag), lambda bits: _encode_varint(bits, _MAX_SIZE_BYTES)
    )[0]
    return F.when(zigzag < 0x80, _encode_byte(zigzag)).otherwise(multi_byte)


def _encode_array_block(count: Column, items: Column) -> Column:
    """Encode all items as one block plus a zero terminator. Empty arrays are just the zero."""
    terminator = F.lit(b"\x00")
    return F.when(count == 0, terminator).otherwise(
        F.concat(_encode_size(count), items, terminator)
    )
