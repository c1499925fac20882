"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

A document table requires ``doc_id`` (bigint) and ``text`` (string) columns. Additional columns are allowed.
"""

from stationcast.tasks import register_module_by_value

register_module_by_value(__name__)
