"""Text preprocessing for language model training. Nothing else in the library depends on this package.

Unless documented otherwise, each operator returns every input row with its result columns appended. Input columns with
the same names are overwritten and all others pass through. Null text is treated as an empty string, duplicate rows get
identical results, and empty input produces empty output.
"""

from meteolake.session import register_module_by_value

register_module_by_value(__name__)
