"""Jobs that export all or part of a registry, or import one."""
