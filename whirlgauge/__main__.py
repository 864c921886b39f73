from whirlgauge.cli import main

main()
