"""The standard sales reports, ad hoc SQL and the report pack."""
