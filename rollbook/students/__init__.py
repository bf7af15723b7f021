"""The college's business rules (enrollment, freshman status, etc.) as DataFrame transformations.

All jobs share these transformations, so each rule is defined once.
"""
