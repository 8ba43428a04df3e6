"""Text corpus preparation for language model training: cleaning, deduplication, labelling, mixing and search.

The operators take documents with an integer `doc_id` column and a `text` column. Those that return the documents
preserve all other columns, except that an output column replaces an input column of the same name.
"""

from tradewind.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
