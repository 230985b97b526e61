"""Return and risk metrics beyond those in the marts."""
