"""Re-export the Bloom filter shared by the corpus operators and the clinical table joins."""

from wardline.operators.sieve import MAX_SIEVE_BYTES, sift

__all__ = ["MAX_SIEVE_BYTES", "sift"]
