from tests.expected.tables import position


def decode_text_messages(tables):
    for message in tables.rows("json_messages"):
        raw_parts = [message["msg_key"], message["msg_value"]]
        decoded_parts = [
            None if part is None else part.decode(errors="replace")
            for part in raw_parts
        ]
        has_invalid_utf8 = any(
            part and part != text.encode()
            for part, text in zip(raw_parts, decoded_parts)
        )
        yield *position(message), *decoded_parts, has_invalid_utf8
