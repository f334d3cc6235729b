"""DuckDB reference queries for the corpus query outputs that can be expressed in SQL."""

# All columns of ``queries.hidden_markov_scoring`` except the model's ``score``.
UNIGRAM_SCORES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text,
        list_reduce(
            list_prepend(4294967295, [ord(c)::BIGINT FOR c IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, byte: list_reduce(
                list_prepend(xor(crc, byte), range(8)),
                lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384)
            )
        ).xor(4294967295) % 5 = 1 AS held_out
    FROM documents
),
tokens AS (
    SELECT number, doc_id, held_out,
        unnest(list_append(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), ' ')) AS token
    FROM numbered
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, train_tokens
"""

# All columns of ``queries.chat_digests`` that do not depend on the chat template.
CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS replies
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(replies) AS loss_chars,
    sha256(replies) AS loss_sha256
FROM joined
"""
