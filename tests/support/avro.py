"""A simple value-by-value Avro encoder and decoder, used as a reference for the library's decoder."""

import io
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1)
FLOAT_FORMATS = {"float": "<f", "double": "<d"}


class DecodeError(Exception):
    pass


def encode_varint(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    out = bytearray()
    while zigzag > 0x7F:
        out.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*out, zigzag])


def frame_message(schema_id: int, payload: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + payload


def encode(schema, value) -> bytes:
    """Encode a value as Avro binary.

    Pass logical types as their underlying value, and unions as ``(branch, value)`` or a bare value.
    """
    if isinstance(schema, list):
        if not isinstance(value, tuple):
            value = (
                next(
                    n for n, s in enumerate(schema) if (s == "null") == (value is None)
                ),
                value,
            )
        return encode_varint(value[0]) + encode(schema[value[0]], value[1])
    avro_type = schema if isinstance(schema, str) else schema["type"]
    if avro_type == "null":
        return b""
    if avro_type == "boolean":
        return bytes([value])
    if avro_type in ("int", "long"):
        return encode_varint(value)
    if avro_type in FLOAT_FORMATS:
        return struct.pack(FLOAT_FORMATS[avro_type], value)
    if avro_type in ("string", "bytes"):
        raw = value.encode() if isinstance(value, str) else value
        return encode_varint(len(raw)) + raw
    if avro_type == "fixed":
        return value
    if avro_type == "enum":
        return encode_varint(schema["symbols"].index(value))
    if avro_type == "record":
        return b"".join(
            encode(field["type"], value[field["name"]]) for field in schema["fields"]
        )
    if avro_type == "array":
        items = [encode(schema["items"], item) for item in value]
    else:
        items = [
            encode("string", k) + encode(schema["values"], v) for k, v in value.items()
        ]
    return (
        encode_varint(len(items)) + b"".join(items) if items else b""
    ) + encode_varint(0)


def decode(schema, raw: bytes):
    """Decode ``raw``, or return None if it isn't exactly one record. Timestamps are naive UTC."""
    stream = io.BytesIO(raw)
    try:
        value = _read_value(schema, stream)
    except DecodeError:
        return None
    return None if stream.read(1) else value


def _read_bytes(stream, size: int) -> bytes:
    if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
        raise DecodeError
    return stream.read(size)


def _read_varint(stream, low=-(2**63), high=2**63) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        byte = _read_bytes(stream, 1)[0]
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            number = (zigzag >> 1) ^ -(zigzag & 1)
            if low <= number < high:
                return number
            break
    raise DecodeError


def _read_value(schema, stream):
    if isinstance(schema, list):
        branch = schema[_read_varint(stream, 0, len(schema))]
        value, non_null_types = _read_value(branch, stream), [
            s for s in schema if s != "null"
        ]
        if (
            value is None
            or len(non_null_types) == 1
            or non_null_types in (["int", "long"], ["float", "double"])
        ):
            return value
        return {
            f"member{n}": value if s == branch else None
            for n, s in enumerate(non_null_types)
        }
    if isinstance(schema, str):
        schema = {"type": schema}
    value = _read_raw(schema, stream)
    logical_type = schema.get("logicalType", "")
    if logical_type == "decimal":
        unscaled = int.from_bytes(value, "big", signed=True)
        if abs(unscaled) >= 10 ** schema["precision"]:
            raise DecodeError
        return Decimal(f"{unscaled}e-{schema['scale']}")
    if logical_type == "date":
        return date(1970, 1, 1) + timedelta(days=value)
    if "timestamp" in logical_type:
        return EPOCH + timedelta(
            microseconds=value * (1000 if "millis" in logical_type else 1)
        )
    return value


def _read_raw(schema, stream):
    avro_type = schema["type"]
    if avro_type == "null":
        return None
    if avro_type == "boolean":
        byte = _read_bytes(stream, 1)[0]
        if byte > 1:
            raise DecodeError
        return bool(byte)
    if avro_type in ("int", "long"):
        return (
            _read_varint(stream, -(2**31), 2**31)
            if avro_type == "int"
            else _read_varint(stream)
        )
    if avro_type in FLOAT_FORMATS:
        return struct.unpack(
            FLOAT_FORMATS[avro_type],
            _read_bytes(stream, struct.calcsize(FLOAT_FORMATS[avro_type])),
        )[0]
    if avro_type in ("string", "bytes", "fixed"):
        raw = _read_bytes(
            stream, schema["size"] if avro_type == "fixed" else _read_varint(stream)
        )
        return raw.decode(errors="replace") if avro_type == "string" else raw
    if avro_type == "enum":
        return schema["symbols"][_read_varint(stream, 0, len(schema["symbols"]))]
    if avro_type == "record":
        return {
            field["name"]: _read_value(field["type"], stream)
            for field in schema["fields"]
        }
    items = []
    while count := _read_varint(stream):
        if count < 0:
            block = _read_bytes(stream, _read_varint(stream))
            stream.seek(-len(block), io.SEEK_CUR)
        for _ in range(abs(count)):
            if avro_type == "array":
                items.append(_read_value(schema["items"], stream))
            else:
                items.append(
                    (
                        _read_value("string", stream),
                        _read_value(schema["values"], stream),
                    )
                )
    return items if avro_type == "array" else dict(items)
