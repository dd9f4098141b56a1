"""Column encryption for personal data such as customer email.

Values are encrypted with AES-256 in GCM mode (Spark's ``aes_encrypt``
default): authenticated, with a fresh random 12-byte nonce per value, so the
ciphertext is the text's UTF-8 length plus 28 bytes and encrypting the same
value twice gives different bytes.  The key is supplied as a one-row frame
and read through a scalar subquery, so it never appears in the query plan
text or in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_BYTES = 32


def key_frame(spark: SparkSession, key: bytes) -> DataFrame:
    """A one-row frame holding a 32-byte key."""
    if len(key) != KEY_BYTES:
        raise ValueError(f"key must be {KEY_BYTES} bytes, got {len(key)}")
    schema = T.StructType([T.StructField("key", T.BinaryType(), False)])
    return spark.createDataFrame([(bytearray(key),)], schema)


def _key(keys: DataFrame) -> Column:
    return keys.select("key").scalar()


def encrypt(value: Column, keys: DataFrame) -> Column:
    """Authenticated, randomised encryption of text; null stays null."""
    return F.aes_encrypt(value, _key(keys))


def decrypt(value: Column, keys: DataFrame) -> Column:
    """Decrypted text, or null when the key is wrong or the bytes were altered."""
    return F.try_aes_decrypt(value, _key(keys)).cast("string")


def flip_last_byte(value: Column) -> Column:
    """The bytes with the last one inverted: a tampered copy, for checks."""
    last = F.conv(F.hex(F.substring(value, -1, 1)), 16, 10).cast("int")
    flipped = F.unhex(F.lpad(F.hex(F.lit(255) - last), 2, "0"))
    return F.concat(F.substring(value, F.lit(1), F.length(value) - 1), flipped)
