"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenisation.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only these two columns
unless documented otherwise, so additional columns may have any name.
"""

import sys

from lapsewatch.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
