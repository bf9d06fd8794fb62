"""Order line facts and the dimension versions they reference."""
