"""Column expressions. All run in the JVM and tolerate malformed input, with ANSI mode on or off."""
