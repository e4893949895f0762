from graphwake.cli import main

main()
