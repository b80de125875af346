from renewlens.cli import main

main()
