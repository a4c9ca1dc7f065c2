from logweave.cli import main

main()
