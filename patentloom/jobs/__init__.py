"""Job entry points that take storage locations, write their results and are safe to rerun."""
