-- The CRC-32 of each id as text, bit by bit. 3988292384 is the reversed polynomial 0xEDB88320.
SELECT doc_id, xor(4294967295, list_reduce(
    [4294967295] || flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda state, bit: xor(state >> 1, (xor(state, bit) & 1) * 3988292384))) AS checksum
FROM documents
